SELECT bike_id, COUNT(trip_id) AS trip_count, CAST(SUM(duration_minutes) AS BIGINT) AS total_minutes,
       timezone('UTC', MIN(start_time)) AS first_start, timezone('UTC', MAX(start_time)) AS last_start
FROM trips WHERE bike_id IS NOT NULL GROUP BY 1
