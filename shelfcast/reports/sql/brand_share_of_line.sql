-- Yearly shares of a brand in a line and of the line in the brand.
WITH pairs AS (
    SELECT year(data_venda) AS ano_venda, id_linha, id_marca, sum(qtd_venda)::BIGINT AS qtd_venda
    FROM sales_fact WHERE data_venda IS NOT NULL AND qtd_venda IS NOT NULL GROUP BY ALL
),
wholes AS (
    SELECT *, sum(qtd_venda) OVER (PARTITION BY ano_venda, id_linha) AS line_qtd,
        sum(qtd_venda) OVER (PARTITION BY ano_venda, id_marca) AS brand_qtd
    FROM pairs
)
SELECT ano_venda, id_linha, id_marca, qtd_venda, if(line_qtd > 0, qtd_venda / line_qtd, NULL) AS share_of_line,
    if(brand_qtd > 0, qtd_venda / brand_qtd, NULL) AS share_of_brand
FROM wholes
