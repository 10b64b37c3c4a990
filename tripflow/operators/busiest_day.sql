SELECT extract_date FROM (
  SELECT CAST(timezone('UTC', start_time) AS DATE) AS extract_date, COUNT(trip_id) AS n FROM trips GROUP BY 1)
ORDER BY n DESC NULLS LAST, extract_date ASC NULLS FIRST LIMIT 1
