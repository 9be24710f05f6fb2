-- Each brand's month beside the month and the year before.
WITH months AS (
    SELECT id_marca, year(data_venda) AS ano_venda, month(data_venda) AS mes_venda, sum(qtd_venda)::BIGINT AS qtd_venda,
        12 * year(data_venda) + month(data_venda) AS month_no
    FROM sales_fact WHERE id_marca IS NOT NULL AND data_venda IS NOT NULL GROUP BY ALL
)
SELECT this.* EXCLUDE (month_no), last_month.qtd_venda AS prev_month_qtd, last_year.qtd_venda AS prev_year_qtd,
    if(prev_year_qtd > 0, (this.qtd_venda - prev_year_qtd) / prev_year_qtd, NULL) AS yoy_growth
FROM months this
LEFT JOIN months last_month ON last_month.id_marca = this.id_marca AND last_month.month_no = this.month_no - 1
LEFT JOIN months last_year ON last_year.id_marca = this.id_marca AND last_year.month_no = this.month_no - 12
