WITH runs AS (SELECT DISTINCT * FROM scheduled_runs),
ok AS (SELECT CAST(timezone('Asia/Taipei', logical_time) AS DATE) - 1 AS day, run_id, rows_written,
              ROW_NUMBER() OVER (PARTITION BY CAST(timezone('Asia/Taipei', logical_time) AS DATE) - 1 ORDER BY ended_at DESC NULLS LAST, run_id DESC) AS rn
       FROM runs WHERE state = 'success'),
src AS (SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, COUNT(*) AS n FROM trips
        WHERE start_time IS NOT NULL GROUP BY 1)
SELECT ok.day, ok.run_id, ok.rows_written AS reported_rows, CAST(coalesce(src.n, 0) AS BIGINT) AS source_rows,
       ok.rows_written - CAST(coalesce(src.n, 0) AS BIGINT) AS difference
FROM ok LEFT JOIN src USING (day) WHERE ok.rn = 1
