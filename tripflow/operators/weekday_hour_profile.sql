SELECT CAST(isodow(d) AS INTEGER) AS weekday, extract_hour, CAST(SUM(n) AS BIGINT) AS total_trips,
       COUNT(d) AS days, (SUM(n)::DOUBLE / COUNT(d))::DOUBLE AS avg_trips
FROM (SELECT CAST(timezone('UTC', start_time) AS DATE) AS d, CAST(hour(timezone('UTC', start_time)) AS BIGINT) AS extract_hour, COUNT(trip_id) AS n FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2
