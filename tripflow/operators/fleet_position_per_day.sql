WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS g(d)),
ends AS (SELECT bike_id, CAST(timezone('UTC', start_time) AS DATE) AS day, end_station_name FROM trips
  WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY bike_id, CAST(timezone('UTC', start_time) AS DATE)
    ORDER BY start_time DESC, encode(end_station_name) DESC NULLS LAST) = 1),
stays AS (SELECT *, LEAD(day) OVER (PARTITION BY bike_id ORDER BY day) AS next_day FROM ends)
SELECT days.day, end_station_name AS station_name, COUNT(*) AS bikes
FROM days JOIN stays ON stays.day <= days.day AND (next_day IS NULL OR days.day < next_day)
GROUP BY 1, 2
