-- Units per line and brand, without the groups whose id is no bigint.
SELECT try_cast(id_linha::VARCHAR || id_marca::VARCHAR AS BIGINT) AS id, id_linha, linha, id_marca, marca,
    sum(qtd_venda)::BIGINT AS qtd_venda
FROM sales_fact
WHERE id IS NOT NULL OR id_linha IS NULL OR id_marca IS NULL
GROUP BY ALL
