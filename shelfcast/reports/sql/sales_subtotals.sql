-- Rows and units at every combination of brand, line and period.
SELECT grouping(id_marca) = 0 AS by_brand, grouping(id_linha) = 0 AS by_line,
    CASE grouping(ano_venda, mes_venda) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS period_level,
    id_marca, id_linha, ano_venda, mes_venda, count(*) AS sale_rows, sum(qtd_venda)::BIGINT AS qtd_venda
FROM (SELECT *, year(data_venda) AS ano_venda, month(data_venda) AS mes_venda FROM sales_fact)
GROUP BY CUBE (id_marca, id_linha), ROLLUP (ano_venda, mes_venda)
HAVING count(*) > 0
