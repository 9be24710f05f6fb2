-- What two calls of each totals procedure do, starting without tables.
WITH states AS (
    SELECT 1 AS call_no, * FROM sales_fact WHERE loaded_at < TIMESTAMP '2019-07-01'
    UNION ALL
    SELECT 2, * FROM sales_fact
),
totals AS (
    SELECT call_no, 'month' AS rollup_name, strftime(data_venda, '%m%Y') AS id_text,
        NULL::BIGINT AS id_linha, NULL::VARCHAR AS linha, NULL::BIGINT AS id_marca, NULL::VARCHAR AS marca,
        month(data_venda) AS mes_venda, year(data_venda) AS ano_venda,
        sum(qtd_venda)::BIGINT AS qtd_venda, count(*) AS sale_rows
    FROM states GROUP BY ALL
    UNION ALL
    SELECT call_no, 'line_brand', id_linha::VARCHAR || id_marca::VARCHAR,
        id_linha, linha, id_marca, marca, NULL, NULL, sum(qtd_venda)::BIGINT, count(*)
    FROM states GROUP BY ALL
    UNION ALL
    SELECT call_no, 'brand_month', id_marca::VARCHAR || strftime(data_venda, '%m%Y'),
        NULL, NULL, id_marca, marca, month(data_venda), year(data_venda), sum(qtd_venda)::BIGINT, count(*)
    FROM states GROUP BY ALL
    UNION ALL
    SELECT call_no, 'line_month', id_linha::VARCHAR || strftime(data_venda, '%m%Y'),
        id_linha, linha, NULL, NULL, month(data_venda), year(data_venda), sum(qtd_venda)::BIGINT, count(*)
    FROM states GROUP BY ALL
),
numbered AS (
    SELECT call_no, rollup_name, try_cast(id_text AS BIGINT) AS id, id IS NULL AND id_text IS NOT NULL AS rejected
    FROM totals
),
calls AS (
    SELECT * FROM unnest(['month', 'line_brand', 'brand_month', 'line_month']) names(rollup_name), range(1, 3) n(call_no)
),
ids AS (
    SELECT calls.*, id, rejected,
        count(*) FILTER (numbered.call_no = calls.call_no) AS offered,
        count(*) FILTER (numbered.call_no < calls.call_no AND NOT rejected) AS stored
    FROM calls LEFT JOIN numbered USING (rollup_name) GROUP BY ALL
),
counted AS (
    SELECT rollup_name, call_no, bool_or(id IS NOT NULL AND stored > 0 AND offered > 1) AS refused,
        sum(offered)::BIGINT AS source_groups,
        sum(if(rejected, offered, 0))::BIGINT AS rejected_groups,
        sum(if(id IS NOT NULL AND offered > 0, stored, 0))::BIGINT AS matched,
        sum(if(NOT rejected AND (id IS NULL OR stored = 0), offered, 0))::BIGINT AS unmatched,
        sum(stored)::BIGINT AS stored_before
    FROM ids GROUP BY ALL
)
SELECT rollup_name, call_no, if(refused, 'refused', 'merged') AS status, source_groups, rejected_groups,
    if(refused, 0, matched) AS updated_rows, if(refused, 0, unmatched) AS inserted_rows,
    stored_before + inserted_rows AS stored_rows
FROM counted
