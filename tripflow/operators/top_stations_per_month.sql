SELECT extract_year, extract_month, rank, start_station_name, trip_count FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY extract_year, extract_month
                                    ORDER BY trip_count DESC, start_station_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT CAST(year(timezone('UTC', start_time)) AS BIGINT) AS extract_year, CAST(month(timezone('UTC', start_time)) AS BIGINT) AS extract_month, start_station_name, COUNT(trip_id) AS trip_count
        FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 5
