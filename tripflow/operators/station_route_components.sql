WITH RECURSIVE links AS (
  SELECT least(start_station_name, end_station_name) AS a, greatest(start_station_name, end_station_name) AS b
  FROM trips
  WHERE trip_id IS NOT NULL AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
    AND start_station_name <> end_station_name
  GROUP BY 1, 2 HAVING COUNT(*) >= 50),
edges AS (SELECT a AS s, b AS d FROM links UNION SELECT b, a FROM links),
reach(s, d) AS (
  SELECT s, s FROM edges
  UNION
  SELECT reach.s, edges.d FROM reach JOIN edges ON reach.d = edges.s)
SELECT s AS station_name, MIN(d) AS component, COUNT(DISTINCT d) AS size FROM reach GROUP BY s
