WITH days AS (SELECT d AS midnight FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS g(d)),
rides AS (SELECT timezone('UTC', start_time) AS s, timezone('UTC', start_time) + to_minutes(duration_minutes) AS e FROM trips
  WHERE trip_id IS NOT NULL AND start_time IS NOT NULL AND duration_minutes > 0),
turns AS (SELECT moment, SUM(change) AS change FROM (SELECT s AS moment, 1 AS change FROM rides UNION ALL SELECT e, -1 FROM rides
  UNION ALL SELECT midnight, 0 FROM days) GROUP BY moment),
running AS (SELECT moment, CAST(moment AS DATE) AS day, SUM(change) OVER (ORDER BY moment) AS n FROM turns)
SELECT day, CAST(n AS BIGINT) AS peak_rides, moment AS reached_at FROM running
WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY n DESC, moment) = 1
