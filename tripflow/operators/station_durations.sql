SELECT start_station_name, AVG(duration_minutes)::DOUBLE AS avg_duration_minutes, COUNT(trip_id) AS trip_count
FROM trips GROUP BY 1
