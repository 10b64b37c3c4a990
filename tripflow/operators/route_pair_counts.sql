SELECT start_station_name, end_station_name, COUNT(trip_id) AS trip_count,
       AVG(duration_minutes)::DOUBLE AS avg_duration_minutes
FROM trips GROUP BY 1, 2
