SELECT strftime(timezone('UTC', start_time), '%Y-%m-%d') AS date, strftime(timezone('UTC', start_time), '%H') AS hour, COUNT(*) AS row_count
FROM (SELECT start_time FROM trips UNION ALL SELECT start_time FROM late_trips)
WHERE start_time IS NOT NULL GROUP BY 1, 2
