SELECT CAST(timezone('UTC', start_time) AS DATE) AS extract_date, COUNT(trip_id) AS trip_count
FROM trips
WHERE start_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2024-08-01 00:00:00+00'
GROUP BY 1 ORDER BY 1
