SELECT CASE WHEN contains(object_name, 'date=') THEN regexp_extract(object_name, 'date=([^/]*)', 1) END AS date,
       CASE WHEN contains(object_name, 'hour=') THEN regexp_extract(object_name, 'hour=([^/]*)', 1) END AS hour,
       COUNT(DISTINCT object_name) AS files, timezone('UTC', MAX(updated_at)) AS latest_update
FROM lake_objects
WHERE starts_with(object_name, 'trips/') AND ends_with(object_name, '.parquet')
GROUP BY 1, 2
