-- Twelve months for each brand and year with sales, with year-to-date and trailing units.
WITH months AS (
    SELECT id_marca, year(data_venda) AS ano_venda, month(data_venda) AS mes_venda, sum(qtd_venda)::BIGINT AS qtd_venda,
        12 * year(data_venda) + month(data_venda) AS month_no
    FROM sales_fact WHERE id_marca IS NOT NULL AND data_venda IS NOT NULL GROUP BY ALL
),
calendar AS (SELECT * FROM (SELECT DISTINCT id_marca, ano_venda FROM months), range(1, 13) m(mes_venda)),
looking_back AS (
    SELECT calendar.*, 12 * calendar.ano_venda + calendar.mes_venda - month_no AS age, coalesce(qtd_venda, 0) AS sold
    FROM calendar JOIN months USING (id_marca)
)
SELECT id_marca, ano_venda, mes_venda, bool_or(age = 0) AS has_sales, sum(if(age = 0, sold, 0))::BIGINT AS qtd_venda,
    sum(if(age BETWEEN 0 AND mes_venda - 1, sold, 0))::BIGINT AS ytd_qtd,
    sum(if(age BETWEEN 0 AND 11, sold, 0))::BIGINT AS trailing_12_qtd
FROM looking_back
GROUP BY ALL
