-- The stored brand-month table after a merge that may be refused.
WITH stored AS (SELECT * FROM stored_brand_month),
source AS (
    SELECT try_cast(id_marca::VARCHAR || strftime(data_venda, '%m%Y') AS BIGINT) AS id, id_marca, marca,
        month(data_venda) AS mes_venda, year(data_venda) AS ano_venda, sum(qtd_venda)::BIGINT AS qtd_venda
    FROM sales_fact WHERE id IS NOT NULL OR id_marca IS NULL OR data_venda IS NULL GROUP BY ALL
),
applied AS (
    SELECT * FROM source
    WHERE NOT EXISTS (SELECT id FROM source WHERE id IN (SELECT id FROM stored) GROUP BY id HAVING count(*) > 1)
)
SELECT stored.id, stored.id_marca, stored.marca, stored.mes_venda, stored.ano_venda,
    if(applied.id IS NULL, stored.qtd_venda, applied.qtd_venda) AS qtd_venda
FROM stored LEFT JOIN applied ON stored.id = applied.id
UNION ALL
SELECT applied.* FROM applied ANTI JOIN stored ON stored.id = applied.id
