-- Units per brand and month, without the groups whose id is no bigint.
SELECT try_cast(id_marca::VARCHAR || strftime(data_venda, '%m%Y') AS BIGINT) AS id, id_marca, marca,
    month(data_venda) AS mes_venda, year(data_venda) AS ano_venda, sum(qtd_venda)::BIGINT AS qtd_venda
FROM sales_fact
WHERE id IS NOT NULL OR id_marca IS NULL OR data_venda IS NULL
GROUP BY ALL
