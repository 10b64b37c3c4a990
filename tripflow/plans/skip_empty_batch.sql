SELECT DATE '2024-02-10' AS day, CAST(COUNT(*) AS BIGINT) AS row_count
FROM trips
WHERE start_time >= TIMESTAMPTZ '2024-02-10 00:00:00+00' AND start_time < TIMESTAMPTZ '2024-02-11 00:00:00+00'
