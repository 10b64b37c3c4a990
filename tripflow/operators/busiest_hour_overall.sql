SELECT CAST(hour(timezone('UTC', start_time)) AS BIGINT) AS extract_hour, COUNT(trip_id) AS trip_count
FROM trips GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST LIMIT 1
