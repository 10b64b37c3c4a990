WITH t AS (SELECT *, CAST(timezone('UTC', start_time) AS DATE) AS day FROM trips WHERE start_time IS NOT NULL),
seen AS (SELECT start_station_id AS id, day, start_station_name AS name FROM t
  UNION ALL SELECT TRY_CAST(regexp_replace(end_station_id, '\.0$', '') AS BIGINT), day, end_station_name FROM t
  WHERE regexp_full_match(end_station_id, '[0-9]+(\.0)?')),
daily AS (SELECT id, day, name FROM seen WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY id, day, name
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id, day ORDER BY COUNT(*) DESC, encode(name)) = 1),
starts AS (SELECT * FROM daily
  QUALIFY LAG(name) OVER (PARTITION BY id ORDER BY day) IS DISTINCT FROM name)
SELECT id AS station_id, day AS valid_from, name AS station_name, LEAD(day) OVER (PARTITION BY id ORDER BY day) - 1 AS valid_to
FROM starts
