-- Units per line and month, without the groups whose id is no bigint.
SELECT try_cast(id_linha::VARCHAR || strftime(data_venda, '%m%Y') AS BIGINT) AS id, id_linha, linha,
    month(data_venda) AS mes_venda, year(data_venda) AS ano_venda, sum(qtd_venda)::BIGINT AS qtd_venda
FROM sales_fact
WHERE id IS NOT NULL OR id_linha IS NULL OR data_venda IS NULL
GROUP BY ALL
