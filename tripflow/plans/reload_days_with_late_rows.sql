WITH loaded AS (
  SELECT CAST(timezone('Asia/Taipei', logical_time) AS DATE) - 1 AS day, MAX(ended_at) AS loaded_at FROM scheduled_runs
  WHERE state = 'success' GROUP BY 1 HAVING MAX(ended_at) IS NOT NULL)
SELECT l.day, COUNT(*) AS late_rows, timezone('UTC', l.loaded_at) AS loaded_at
FROM late_trips AS t JOIN loaded AS l ON CAST(timezone('UTC', t.start_time) AS DATE) = l.day
WHERE t.start_time IS NOT NULL AND t.received_at > l.loaded_at
GROUP BY l.day, l.loaded_at
