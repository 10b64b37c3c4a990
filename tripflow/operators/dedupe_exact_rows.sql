SELECT DISTINCT trip_id, subscriber_type, bike_id, bike_type, timezone('UTC', start_time) AS start_time,
       start_station_id, start_station_name, end_station_id, end_station_name, duration_minutes
FROM trips
