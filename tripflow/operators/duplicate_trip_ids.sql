SELECT trip_id, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS versions
FROM (SELECT trip_id, subscriber_type, bike_id, bike_type, start_time, start_station_id, start_station_name, end_station_id, end_station_name, duration_minutes, COUNT(*) AS c FROM trips WHERE trip_id IS NOT NULL GROUP BY ALL)
GROUP BY trip_id HAVING SUM(c) >= 2
