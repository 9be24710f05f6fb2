-- The three best-selling lines of each month with their leading brands.
WITH brands AS (
    SELECT year(data_venda) AS ano_venda, month(data_venda) AS mes_venda, id_linha, id_marca, sum(qtd_venda)::BIGINT AS sold
    FROM sales_fact WHERE id_linha IS NOT NULL AND data_venda IS NOT NULL AND qtd_venda IS NOT NULL GROUP BY ALL
)
SELECT ano_venda, mes_venda, id_linha,
    rank() OVER (PARTITION BY ano_venda, mes_venda ORDER BY sum(sold) DESC) AS line_rank,
    sum(sold)::BIGINT AS qtd_venda,
    first(id_marca ORDER BY sold DESC, id_marca) FILTER (id_marca IS NOT NULL) AS top_id_marca,
    first(sold ORDER BY sold DESC) FILTER (id_marca IS NOT NULL) AS top_brand_qtd
FROM brands
GROUP BY ano_venda, mes_venda, id_linha
QUALIFY line_rank <= 3
