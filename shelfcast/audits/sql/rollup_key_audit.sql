-- Joined-digits ids that are null, no bigint, or shared by several groups.
WITH totals AS (
    SELECT 'month' AS rollup_name, strftime(data_venda, '%m%Y') AS id_text,
        NULL::BIGINT AS id_linha, NULL::VARCHAR AS linha, NULL::BIGINT AS id_marca, NULL::VARCHAR AS marca,
        month(data_venda) AS mes_venda, year(data_venda) AS ano_venda,
        sum(qtd_venda)::BIGINT AS qtd_venda, count(*) AS sale_rows
    FROM sales_fact GROUP BY ALL
    UNION ALL
    SELECT 'line_brand', id_linha::VARCHAR || id_marca::VARCHAR,
        id_linha, linha, id_marca, marca, NULL, NULL, sum(qtd_venda)::BIGINT, count(*)
    FROM sales_fact GROUP BY ALL
    UNION ALL
    SELECT 'brand_month', id_marca::VARCHAR || strftime(data_venda, '%m%Y'),
        NULL, NULL, id_marca, marca, month(data_venda), year(data_venda), sum(qtd_venda)::BIGINT, count(*)
    FROM sales_fact GROUP BY ALL
    UNION ALL
    SELECT 'line_month', id_linha::VARCHAR || strftime(data_venda, '%m%Y'),
        id_linha, linha, NULL, NULL, month(data_venda), year(data_venda), sum(qtd_venda)::BIGINT, count(*)
    FROM sales_fact GROUP BY ALL
)
SELECT rollup_name, id_text,
    CASE
        WHEN id_text IS NULL THEN 'null_id'
        WHEN try_cast(id_text AS BIGINT) IS NULL THEN 'not_bigint'
        WHEN count(DISTINCT (id_linha, id_marca, mes_venda, ano_venda)) > 1 THEN 'collision'
        WHEN count(*) > 1 THEN 'label_drift'
    END AS problem,
    count(*) AS group_count, sum(sale_rows)::BIGINT AS sale_rows
FROM (SELECT * REPLACE (coalesce(try_cast(id_text AS BIGINT)::VARCHAR, id_text) AS id_text) FROM totals)
GROUP BY rollup_name, id_text
HAVING problem IS NOT NULL
