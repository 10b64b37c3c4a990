SELECT 'Route from ' || start_station_name || ' to ' || end_station_name AS route, COUNT(trip_id) AS trip_count
FROM trips GROUP BY 1
