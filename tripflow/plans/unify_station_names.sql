WITH t AS (SELECT trip_id, CAST(timezone('UTC', start_time) AS DATE) AS day, start_station_id AS a_id, start_station_name AS a_name,
    CASE WHEN regexp_full_match(end_station_id, '[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(end_station_id, '\.0$', '') AS BIGINT) END AS b_id,
    end_station_name AS b_name
  FROM trips WHERE start_time IS NOT NULL),
seen AS (SELECT a_id AS id, day, a_name AS name FROM t UNION ALL SELECT b_id, day, b_name FROM t),
daily AS (SELECT id, day, name FROM seen WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY id, day, name
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id, day ORDER BY COUNT(*) DESC, encode(name)) = 1),
renamed AS (SELECT t.*, a.name AS a_new, b.name AS b_new FROM t
  ASOF LEFT JOIN daily AS a ON t.a_id = a.id AND t.day >= a.day ASOF LEFT JOIN daily AS b ON t.b_id = b.id AND t.day >= b.day),
used AS (
  SELECT a_name AS name, COUNT(trip_id) AS db, 0 AS da, 0 AS ab, 0 AS aa FROM renamed GROUP BY 1
  UNION ALL SELECT COALESCE(a_new, a_name), 0, COUNT(trip_id), 0, 0 FROM renamed GROUP BY 1
  UNION ALL SELECT b_name, 0, 0, COUNT(trip_id), 0 FROM renamed GROUP BY 1
  UNION ALL SELECT COALESCE(b_new, b_name), 0, 0, 0, COUNT(trip_id) FROM renamed GROUP BY 1)
SELECT name AS station_name, CAST(SUM(db) AS BIGINT) AS departures_before, CAST(SUM(da) AS BIGINT) AS departures_after,
  CAST(SUM(ab) AS BIGINT) AS arrivals_before, CAST(SUM(aa) AS BIGINT) AS arrivals_after
FROM used GROUP BY name
