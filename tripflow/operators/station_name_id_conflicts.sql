SELECT start_station_id, COUNT(*) AS name_count, list_sort(list(start_station_name)) AS names
FROM (SELECT DISTINCT start_station_id, start_station_name FROM trips
      WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL)
GROUP BY 1 HAVING COUNT(*) >= 2
