-- Days on which a brand sold over five times the median of the 28 days before.
WITH day_sums AS (
    SELECT id_marca, data_venda, sum(qtd_venda)::BIGINT AS qtd_venda
    FROM sales_fact WHERE qtd_venda IS NOT NULL GROUP BY ALL
)
SELECT today.*, count(*) AS history_days, median(past.qtd_venda::DOUBLE) AS median_qtd
FROM day_sums today
JOIN day_sums past ON past.id_marca = today.id_marca AND today.data_venda - past.data_venda BETWEEN 1 AND 28
GROUP BY today.id_marca, today.data_venda, today.qtd_venda
HAVING history_days >= 14 AND median_qtd > 0 AND today.qtd_venda > 5 * median_qtd
