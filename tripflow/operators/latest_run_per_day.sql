WITH runs AS (SELECT DISTINCT * FROM scheduled_runs),
r AS (SELECT CAST(timezone('Asia/Taipei', logical_time) AS DATE) - 1 AS day, *, ROW_NUMBER() OVER (PARTITION BY CAST(timezone('Asia/Taipei', logical_time) AS DATE) - 1 ORDER BY started_at DESC NULLS LAST, run_id DESC) AS rn
      FROM runs)
SELECT day, COUNT(*) AS attempts, bool_or(state = 'success') AS succeeded,
       max(state) FILTER (WHERE rn = 1) AS latest_state, timezone('UTC', max(ended_at) FILTER (WHERE rn = 1)) AS latest_ended_at
FROM r GROUP BY day
