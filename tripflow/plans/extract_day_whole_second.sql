SELECT trip_id, subscriber_type, bike_id, bike_type, timezone('UTC', start_time) AS start_time, start_station_id,
       start_station_name, end_station_id, end_station_name, duration_minutes
FROM trips
WHERE start_time BETWEEN TIMESTAMPTZ '2024-07-07 00:00:00+00' AND TIMESTAMPTZ '2024-07-07 23:59:59+00'
