SELECT start_station_name, COUNT(trip_id) AS number_of_trip
FROM trips GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST LIMIT 5
