SELECT strftime(timezone('UTC', start_time), '%Y-%m-%d') AS date, strftime(timezone('UTC', start_time), '%H') AS hour,
  trip_id, subscriber_type, bike_id, bike_type, timezone('UTC', start_time) AS start_time, start_station_id, start_station_name,
  end_station_id, end_station_name, duration_minutes
FROM trips WHERE start_time IS NOT NULL AND (trip_id IN (SELECT CAST(20000000000 + i AS VARCHAR) FROM range(100) AS r(i))
  OR trip_id IN (SELECT CAST(20090000000 + i AS VARCHAR) FROM range(10) AS r(i)))
