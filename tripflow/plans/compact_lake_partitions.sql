SELECT strftime(timezone('UTC', start_time), '%Y-%m-%d') AS date, strftime(timezone('UTC', start_time), '%H') AS hour, COUNT(*) AS row_count,
       CAST(greatest(1, floor(COUNT(*) / 1000000)) AS BIGINT) AS files
FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2
