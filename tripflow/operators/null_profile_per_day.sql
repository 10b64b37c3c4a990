SELECT CAST(timezone('UTC', start_time) AS DATE) AS extract_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE trip_id IS NULL) AS null_trip_id,
       COUNT(*) FILTER (WHERE start_station_name IS NULL) AS null_start_station_name,
       COUNT(*) FILTER (WHERE end_station_name IS NULL) AS null_end_station_name,
       COUNT(*) FILTER (WHERE duration_minutes IS NULL) AS null_duration
FROM trips GROUP BY 1
