-- What a brand-month merge would do to each id.
WITH totals AS (
    SELECT try_cast(id_marca::VARCHAR || strftime(data_venda, '%m%Y') AS BIGINT) AS id, id_marca, marca,
        date_trunc('month', data_venda), sum(qtd_venda) AS qtd_venda
    FROM sales_fact WHERE id IS NOT NULL GROUP BY ALL
),
source AS (SELECT id, count(*) AS n, sum(qtd_venda)::BIGINT AS new_qtd FROM totals GROUP BY id),
stored AS (
    SELECT id, count(*) AS n, max(qtd_venda) AS old_qtd, list(qtd_venda) AS quantities
    FROM stored_brand_month WHERE id IS NOT NULL GROUP BY id
)
SELECT id,
    CASE
        WHEN stored.n IS NULL THEN 'insert'
        WHEN source.n IS NULL THEN 'stale'
        WHEN source.n > 1 THEN 'conflict'
        WHEN len(list_filter(quantities, lambda q: q IS DISTINCT FROM new_qtd)) = 0 THEN 'same'
        ELSE 'update'
    END AS action,
    coalesce(stored.n, 0) AS stored_rows, coalesce(source.n, 0) AS source_groups, old_qtd, new_qtd
FROM stored FULL JOIN source USING (id)
