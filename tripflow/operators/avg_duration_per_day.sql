SELECT CAST(timezone('UTC', start_time) AS DATE) AS extract_date, AVG(duration_minutes)::DOUBLE AS average_trip_duration_minutes
FROM trips GROUP BY 1 ORDER BY 1 NULLS FIRST
