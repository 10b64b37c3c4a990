WITH t AS (SELECT CAST(timezone('UTC', start_time) AS DATE) AS d, start_station_name AS s, end_station_name AS e
               FROM trips WHERE start_time IS NOT NULL AND trip_id IS NOT NULL),
f AS (SELECT d, s AS station_name, 1 AS dep, 0 AS arr FROM t WHERE s IS NOT NULL
      UNION ALL SELECT d, e, 0, 1 FROM t WHERE e IS NOT NULL)
SELECT d AS extract_date, station_name, CAST(SUM(dep) AS BIGINT) AS departures, CAST(SUM(arr) AS BIGINT) AS arrivals,
       CAST(SUM(arr) - SUM(dep) AS BIGINT) AS net
FROM f GROUP BY 1, 2
