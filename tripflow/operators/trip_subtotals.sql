SELECT GROUPING(m) = 0 AS by_month, GROUPING(subscriber_type) = 0 AS by_plan, GROUPING(bike_type) = 0 AS by_bike_type,
  year(m) AS extract_year, month(m) AS extract_month, subscriber_type, bike_type,
  COUNT(trip_id) AS trip_count, AVG(duration_minutes) AS avg_duration_minutes
FROM (SELECT *, date_trunc('month', timezone('UTC', start_time)) AS m FROM trips)
GROUP BY CUBE (m, subscriber_type, bike_type)
