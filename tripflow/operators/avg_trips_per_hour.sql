SELECT extract_hour,
       (SUM(n)::DOUBLE / NULLIF(COUNT(extract_date), 0))::DOUBLE AS avg_trip_number_count_per_hour
FROM (SELECT CAST(timezone('UTC', start_time) AS DATE) AS extract_date, CAST(hour(timezone('UTC', start_time)) AS BIGINT) AS extract_hour, COUNT(trip_id) AS n FROM trips GROUP BY 1, 2)
GROUP BY 1 ORDER BY 1 NULLS FIRST
