SELECT DISTINCT run_id, timezone('UTC', logical_time) AS logical_time, CAST(timezone('Asia/Taipei', logical_time) AS DATE) - 1 AS target_day
FROM scheduled_runs
