SELECT start_station_name FROM (
  SELECT start_station_name, AVG(duration_minutes) AS m FROM trips GROUP BY 1)
ORDER BY m DESC NULLS LAST, start_station_name ASC NULLS FIRST LIMIT 1
