-- What each month folder of the compacted sales table must hold.
SELECT year(data_venda) AS ano_venda, month(data_venda) AS mes_venda, count(*) AS sale_rows,
    count(DISTINCT load_id) AS load_count, sum(qtd_venda)::BIGINT AS qtd_venda, max(loaded_at) AS last_loaded_at
FROM sales_fact
GROUP BY ALL
