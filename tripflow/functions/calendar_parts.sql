SELECT trip_id, timezone('UTC', start_time) AS start_time, CAST(timezone('UTC', start_time) AS DATE) AS extract_date, CAST(hour(timezone('UTC', start_time)) AS BIGINT) AS extract_hour,
       CAST(year(timezone('UTC', start_time)) AS BIGINT) AS extract_year, CAST(month(timezone('UTC', start_time)) AS BIGINT) AS extract_month, date_trunc('hour', timezone('UTC', start_time)) AS hour_start
FROM trips
