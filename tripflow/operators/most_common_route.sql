SELECT route FROM (
  SELECT 'Route from ' || start_station_name || ' to ' || end_station_name AS route, COUNT(trip_id) AS n
  FROM trips GROUP BY 1)
ORDER BY n DESC NULLS LAST, route ASC NULLS FIRST LIMIT 1
