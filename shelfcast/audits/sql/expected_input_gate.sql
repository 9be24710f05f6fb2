-- Expected against landed paths.
WITH arrivals AS (
    SELECT object_path, count(*) AS landings, min(landed_at) AS first_landed_at FROM workbook_files GROUP BY ALL
)
SELECT delivery_id, object_path,
    CASE WHEN delivery_id IS NULL THEN 'unexpected' WHEN landings IS NULL THEN 'missing' ELSE 'landed' END AS status,
    coalesce(landings, 0) AS uploads, first_landed_at,
    if(delivery_id IS NULL, NULL, bool_and(landings IS NOT NULL) OVER (PARTITION BY delivery_id)) AS delivery_ready
FROM (SELECT DISTINCT delivery_id, object_path FROM expected_files) FULL JOIN arrivals USING (object_path)
