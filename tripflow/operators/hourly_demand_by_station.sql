SELECT start_station_name, extract_hour, (SUM(n)::DOUBLE / COUNT(d))::DOUBLE AS avg_trips
FROM (SELECT start_station_name, CAST(timezone('UTC', start_time) AS DATE) AS d, CAST(hour(timezone('UTC', start_time)) AS BIGINT) AS extract_hour, COUNT(trip_id) AS n
      FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1, 2
