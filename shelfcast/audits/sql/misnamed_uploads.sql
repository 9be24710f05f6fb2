-- Missing paths beside the latest unexpected upload whose path differs only in case, accents, copy marks or separators.
WITH paths AS (SELECT object_path FROM expected_files UNION SELECT object_path FROM workbook_files),
folded AS (
    SELECT object_path, regexp_replace(lower(strip_accents(object_path)), '[ \t\r\n\x{00A0}]+', ' ', 'g') AS path
    FROM paths
),
loose AS (
    SELECT object_path,
        translate(regexp_replace(path, '( ?\([0-9]+\)| - copy| - copia)+(\.\w+)$', '\2'), ' _-', '') AS near_name
    FROM folded
),
missing AS (
    SELECT DISTINCT delivery_id, object_path, near_name
    FROM expected_files JOIN loose USING (object_path) ANTI JOIN workbook_files USING (object_path)
),
strays AS (
    SELECT object_path AS landed_as, file_id, landed_at, near_name
    FROM workbook_files JOIN loose USING (object_path) ANTI JOIN expected_files USING (object_path)
)
SELECT delivery_id, object_path, landed_as, file_id, landed_at
FROM missing JOIN strays USING (near_name)
QUALIFY row_number() OVER (PARTITION BY delivery_id, object_path ORDER BY landed_at DESC, file_id DESC) = 1
