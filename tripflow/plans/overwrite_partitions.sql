SELECT strftime(timezone('UTC', start_time), '%Y-%m-%d') AS date, strftime(timezone('UTC', start_time), '%H') AS hour, COUNT(*) AS row_count
FROM trips
WHERE start_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2024-07-04 00:00:00+00'
  AND NOT (strftime(timezone('UTC', start_time), '%Y-%m-%d') = '2024-07-02' AND strftime(timezone('UTC', start_time), '%H') = '07' AND NOT coalesce(regexp_matches(trip_id, '[02468]$'), false))
GROUP BY 1, 2
