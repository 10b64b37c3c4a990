SELECT start_station_name, COUNT(*) AS id_count, list_sort(list(start_station_id)) AS ids
FROM (SELECT DISTINCT start_station_name, start_station_id FROM trips
      WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL)
GROUP BY 1 HAVING COUNT(*) >= 2
