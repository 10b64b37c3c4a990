SELECT CAST(year(timezone('UTC', start_time)) AS BIGINT) AS extract_year, CAST(month(timezone('UTC', start_time)) AS BIGINT) AS extract_month, subscriber_type, COUNT(trip_id) AS trip_count,
       AVG(duration_minutes)::DOUBLE AS avg_duration_minutes
FROM trips GROUP BY 1, 2, 3
