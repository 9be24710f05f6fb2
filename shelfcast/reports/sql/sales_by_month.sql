-- Units per month.
SELECT strftime(data_venda, '%m%Y')::BIGINT AS id, sum(qtd_venda)::BIGINT AS qtd_venda,
    month(data_venda) AS mes_venda, year(data_venda) AS ano_venda
FROM sales_fact
GROUP BY ALL
