WITH r AS (SELECT DISTINCT * FROM trips WHERE bike_id IS NOT NULL AND start_time IS NOT NULL),
s AS (SELECT bike_id, start_station_name,
             LAG(end_station_name) OVER (PARTITION BY bike_id ORDER BY start_time, trip_id NULLS FIRST,
                                                  start_station_name NULLS FIRST, end_station_name NULLS FIRST) AS prev_end
      FROM r)
SELECT bike_id, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE prev_end IS NOT NULL AND start_station_name IS NOT NULL AND prev_end <> start_station_name) AS relocations
FROM s GROUP BY 1
