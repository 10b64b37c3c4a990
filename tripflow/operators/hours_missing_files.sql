WITH loaded AS (SELECT DISTINCT CAST(CAST(timezone('Asia/Taipei', logical_time) AS DATE) - 1 AS VARCHAR) AS date FROM scheduled_runs WHERE state = 'success'),
hours AS (SELECT strftime(timezone('UTC', start_time), '%Y-%m-%d') AS date, strftime(timezone('UTC', start_time), '%H') AS hour,
                 COUNT(*) AS source_rows
          FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2),
files AS (SELECT DISTINCT regexp_extract(object_name, '(^|/)date=([^/]*)', 2) AS date,
                          regexp_extract(object_name, '(^|/)hour=([^/]*)', 2) AS hour
          FROM lake_objects
          WHERE starts_with(object_name, 'trips/') AND ends_with(object_name, '.parquet')
            AND contains(object_name, 'date=') AND contains(object_name, 'hour='))
SELECT h.date, h.hour, h.source_rows FROM hours AS h
WHERE h.date IN (SELECT date FROM loaded)
  AND NOT EXISTS (SELECT 1 FROM files AS f WHERE f.date = h.date AND f.hour = h.hour)
