-- Month totals with all loads, and with each file's latest load only.
SELECT year(data_venda) AS ano_venda, month(data_venda) AS mes_venda,
    count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
    sum(qtd_venda)::BIGINT AS qtd_before, (sum(qtd_venda) FILTER (kept))::BIGINT AS qtd_after
FROM (
    SELECT *, load_id = first(load_id) OVER (PARTITION BY source_file ORDER BY loaded_at DESC, load_id DESC) AS kept
    FROM sales_fact
)
GROUP BY ALL
