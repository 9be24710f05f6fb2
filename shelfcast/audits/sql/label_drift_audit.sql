-- The spellings of brand and line ids that have several.
WITH labelled AS (
    SELECT 'brand' AS dimension, id_marca AS member_id, marca AS label, data_venda FROM sales_fact
    UNION ALL
    SELECT 'line', id_linha, linha, data_venda FROM sales_fact
),
spellings AS (
    SELECT dimension, member_id, label, count(*) AS sale_rows, min(data_venda) AS first_sale, max(data_venda) AS last_sale
    FROM labelled WHERE member_id IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY dimension, member_id ORDER BY label IS NULL, sale_rows DESC, label) = 1 AS is_main
FROM spellings
QUALIFY count(*) OVER (PARTITION BY dimension, member_id) > 1
