WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-06-01', DATE '2025-01-01', INTERVAL 1 DAY) AS t(d)),
done AS (SELECT DISTINCT CAST(timezone('Asia/Taipei', logical_time) AS DATE) - 1 AS day FROM scheduled_runs WHERE state = 'success'),
cnt AS (SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, COUNT(*) AS n
        FROM trips WHERE start_time IS NOT NULL GROUP BY 1)
SELECT days.day, CAST(coalesce(cnt.n, 0) AS BIGINT) AS row_count
FROM days LEFT JOIN cnt USING (day)
WHERE days.day NOT IN (SELECT day FROM done WHERE day IS NOT NULL)
ORDER BY 1
