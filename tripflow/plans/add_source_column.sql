WITH lake AS (SELECT start_time, NULL AS received_at FROM trips UNION ALL SELECT start_time, received_at FROM late_trips)
SELECT strftime(timezone('UTC', start_time), '%Y-%m-%d') AS date, strftime(timezone('UTC', start_time), '%H') AS hour,
  COUNT(*) AS row_count, COUNT(received_at) AS rows_with_column, timezone('UTC', MAX(received_at)) AS last_received_at
FROM lake WHERE start_time IS NOT NULL GROUP BY 1, 2
