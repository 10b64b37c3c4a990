SELECT CAST(timezone('UTC', start_time) AS DATE) AS extract_date, COUNT(trip_id) AS trip_count
FROM trips GROUP BY 1 ORDER BY 1 NULLS FIRST
