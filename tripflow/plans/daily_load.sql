SELECT strftime(timezone('UTC', start_time), '%Y-%m-%d') AS date, strftime(timezone('UTC', start_time), '%H') AS hour, COUNT(*) AS row_count
FROM trips
WHERE start_time >= TIMESTAMPTZ '2024-07-08 00:00:00+00' AND start_time < TIMESTAMPTZ '2024-07-09 00:00:00+00'
GROUP BY 1, 2
