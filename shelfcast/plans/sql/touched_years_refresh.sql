-- Brand-month totals of all sales, marking the years that the loads since December 2019 touch.
WITH marked AS (
    SELECT *, bool_or(loaded_at >= TIMESTAMP '2019-12-01') OVER (PARTITION BY year(data_venda)) AS refreshed
    FROM sales_fact
)
SELECT id_marca, marca, month(data_venda) AS mes_venda, year(data_venda) AS ano_venda,
    sum(qtd_venda)::BIGINT AS qtd_venda, refreshed
FROM marked
GROUP BY ALL
