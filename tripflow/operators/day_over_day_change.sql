WITH c AS (SELECT CAST(timezone('UTC', start_time) AS DATE) AS extract_date, COUNT(trip_id) AS trip_count FROM trips
           WHERE start_time IS NOT NULL GROUP BY 1)
SELECT c.extract_date, c.trip_count, p.trip_count AS prev_day_count, c.trip_count - p.trip_count AS change
FROM c LEFT JOIN c AS p ON p.extract_date = c.extract_date - INTERVAL 1 DAY
ORDER BY 1
