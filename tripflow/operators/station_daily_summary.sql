SELECT CAST(timezone('UTC', start_time) AS DATE) AS extract_date, start_station_name, COUNT(trip_id) AS trip_count,
       AVG(duration_minutes)::DOUBLE AS avg_duration_minutes, CAST(SUM(duration_minutes) AS BIGINT) AS total_minutes
FROM trips GROUP BY 1, 2
