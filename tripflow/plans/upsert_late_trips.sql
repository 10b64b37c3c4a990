WITH late AS (
  SELECT * EXCLUDE (received_at) FROM late_trips WHERE start_time IS NOT NULL AND trip_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY trip_id
    ORDER BY received_at DESC, start_time DESC, duration_minutes DESC NULLS LAST) = 1),
lake AS (
  SELECT start_time, duration_minutes FROM trips
  WHERE start_time IS NOT NULL AND (trip_id IS NULL OR trip_id NOT IN (SELECT trip_id FROM late))
  UNION ALL SELECT start_time, duration_minutes FROM late
  UNION ALL SELECT start_time, duration_minutes FROM late_trips WHERE start_time IS NOT NULL AND trip_id IS NULL)
SELECT strftime(timezone('UTC', start_time), '%Y-%m-%d') AS date, strftime(timezone('UTC', start_time), '%H') AS hour,
  COUNT(*) AS row_count, CAST(SUM(duration_minutes) AS BIGINT) AS total_minutes
FROM lake GROUP BY 1, 2
