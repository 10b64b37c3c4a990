WITH t AS (SELECT date_trunc('day', timezone('UTC', start_time)) AS day,
    60 * hour(timezone('UTC', start_time)) + minute(timezone('UTC', start_time)) AS m, COUNT(*) AS n
  FROM trips WHERE start_time IS NOT NULL AND trip_id IS NOT NULL GROUP BY 1, 2),
windows AS (SELECT t.day, opens, SUM(n) AS trips FROM t JOIN range(1381) AS r(opens) ON t.m BETWEEN opens AND opens + 59 GROUP BY 1, 2)
SELECT CAST(day AS DATE) AS day, day + to_minutes(opens) AS window_start, CAST(trips AS BIGINT) AS trip_count FROM windows
QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY trips DESC, opens) = 1
