SELECT CAST(timezone('UTC', start_time) AS DATE) AS extract_date, COUNT(*) AS late_rows,
       AVG((epoch_us(received_at) - epoch_us(start_time)) / 3600000000.0)::DOUBLE AS avg_delay_hours,
       MAX((epoch_us(received_at) - epoch_us(start_time)) / 3600000000.0)::DOUBLE AS max_delay_hours
FROM late_trips WHERE start_time IS NOT NULL GROUP BY 1
