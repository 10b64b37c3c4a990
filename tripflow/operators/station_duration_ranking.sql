SELECT CAST(ROW_NUMBER() OVER (ORDER BY m DESC, start_station_name ASC NULLS FIRST) AS INTEGER) AS rank,
       start_station_name, m AS avg_duration_minutes, n AS trip_count
FROM (SELECT start_station_name, AVG(duration_minutes)::DOUBLE AS m, COUNT(trip_id) AS n FROM trips GROUP BY 1)
WHERE n >= 30 AND m IS NOT NULL
ORDER BY m DESC, start_station_name ASC NULLS FIRST LIMIT 10
