SELECT CAST(year(timezone('UTC', start_time)) AS BIGINT) AS extract_year, CAST(month(timezone('UTC', start_time)) AS BIGINT) AS extract_month, COUNT(trip_id) AS number_of_trips
FROM trips GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
