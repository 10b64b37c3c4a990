SELECT start_station_name, COUNT(*) AS trip_count,
       COUNT(*) FILTER (WHERE end_station_name = start_station_name) AS round_trips,
       (COUNT(*) FILTER (WHERE end_station_name = start_station_name))::DOUBLE / COUNT(*) AS share
FROM trips WHERE trip_id IS NOT NULL AND start_station_name IS NOT NULL GROUP BY 1
