WITH lake AS (
  SELECT *, CAST(t AS DATE) AS day, hour(t) AS h FROM (
    SELECT trip_id, start_station_name AS station, end_station_name AS other, duration_minutes AS minutes,
      timezone('UTC', start_time) AS t FROM trips WHERE start_time IS NOT NULL
    UNION ALL SELECT trip_id, start_station_name, end_station_name, duration_minutes, timezone('UTC', start_time)
    FROM late_trips WHERE start_time IS NOT NULL)),
days AS (SELECT day, COUNT(trip_id) AS n, AVG(minutes) AS mean FROM lake GROUP BY day),
hours AS (SELECT day, h, COUNT(trip_id) AS n FROM lake GROUP BY day, h),
stations AS (SELECT station, COUNT(trip_id) AS n, AVG(minutes) AS mean FROM lake GROUP BY station),
routes AS (SELECT 'Route from ' || station || ' to ' || other AS route, COUNT(trip_id) AS n FROM lake GROUP BY 1),
found AS (
  SELECT 'trips_per_day' AS report, ROW_NUMBER() OVER (ORDER BY day) AS position, CAST(day AS VARCHAR) AS label, CAST(n AS DOUBLE) AS value FROM days
  UNION ALL SELECT 'avg_duration_per_day', ROW_NUMBER() OVER (ORDER BY day), CAST(day AS VARCHAR), mean FROM days
  UNION ALL SELECT 'top_start_stations', ROW_NUMBER() OVER (ORDER BY n DESC, encode(station) NULLS FIRST), station, n FROM stations
  UNION ALL SELECT 'avg_trips_per_hour', ROW_NUMBER() OVER (ORDER BY h), lpad(CAST(h AS VARCHAR), 2, '0'), SUM(n) / COUNT(*) FROM hours GROUP BY h
  UNION ALL SELECT 'most_common_route', ROW_NUMBER() OVER (ORDER BY n DESC, encode(route) NULLS FIRST), route, NULL FROM routes
  UNION ALL SELECT 'trips_per_month', ROW_NUMBER() OVER (ORDER BY strftime(day, '%Y-%m')), strftime(day, '%Y-%m'), SUM(n) FROM days GROUP BY strftime(day, '%Y-%m')
  UNION ALL SELECT 'longest_avg_duration_station', ROW_NUMBER() OVER (ORDER BY mean DESC NULLS LAST, encode(station) NULLS FIRST), station, NULL FROM stations
  UNION ALL SELECT 'busiest_hours_per_day', ROW_NUMBER() OVER (ORDER BY day, h), CAST(day AS VARCHAR), h
    FROM (SELECT * FROM hours QUALIFY RANK() OVER (PARTITION BY day ORDER BY n DESC) = 1)
  UNION ALL SELECT 'busiest_day', ROW_NUMBER() OVER (ORDER BY n DESC, day), CAST(day AS VARCHAR), NULL FROM days)
SELECT * FROM found
WHERE position <= CASE WHEN report = 'top_start_stations' THEN 5
  WHEN report IN ('most_common_route', 'longest_avg_duration_station', 'busiest_day') THEN 1 ELSE position END
