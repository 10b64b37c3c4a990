WITH c AS (
  SELECT CAST(timezone('UTC', start_time) AS DATE) AS d, CAST(hour(timezone('UTC', start_time)) AS BIGINT) AS h, COUNT(trip_id) AS n FROM trips GROUP BY 1, 2),
m AS (SELECT d, h, n, MAX(n) OVER (PARTITION BY d) AS mx FROM c)
SELECT d AS day, h AS busiest_hour_of_the_day FROM m WHERE n = mx ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
