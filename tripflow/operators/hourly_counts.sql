SELECT CAST(timezone('UTC', start_time) AS DATE) AS extract_date, CAST(hour(timezone('UTC', start_time)) AS BIGINT) AS extract_hour, COUNT(trip_id) AS count_trip_number
FROM trips GROUP BY 1, 2
