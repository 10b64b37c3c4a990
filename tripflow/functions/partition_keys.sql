SELECT trip_id, timezone('UTC', start_time) AS start_time,
       strftime(timezone('UTC', start_time), '%Y-%m-%d') AS date, strftime(timezone('UTC', start_time), '%H') AS hour
FROM trips WHERE start_time IS NOT NULL
