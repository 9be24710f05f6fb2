-- Month totals with every copy of a sale row, and with one copy of each.
SELECT year(data_venda) AS ano_venda, month(data_venda) AS mes_venda,
    count(*) AS all_rows, count(*) FILTER (copy_no = 1) AS distinct_rows,
    sum(qtd_venda)::BIGINT AS all_qtd, (sum(qtd_venda) FILTER (copy_no = 1))::BIGINT AS distinct_qtd
FROM (
    SELECT *, row_number() OVER (PARTITION BY id_marca, marca, id_linha, linha, data_venda, qtd_venda) AS copy_no
    FROM sales_fact
)
GROUP BY ALL
