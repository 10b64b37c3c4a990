SELECT CAST(timezone('UTC', start_time) AS DATE) AS extract_date,
       CAST(hour(timezone('UTC', start_time)) AS BIGINT) AS extract_hour,
       start_station_name, end_station_name,
       COUNT(trip_id) AS trip_count,
       CAST(SUM(duration_minutes) AS BIGINT) AS duration_total,
       COUNT(duration_minutes) AS duration_rows
FROM trips GROUP BY 1, 2, 3, 4
