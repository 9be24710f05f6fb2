-- The line-month table after two merges; the second holds only the years that the later loads touch.
WITH states AS (
    SELECT 1 AS call_no, * FROM sales_fact WHERE loaded_at < TIMESTAMP '2019-07-01'
    UNION ALL
    SELECT 2, * FROM sales_fact
    QUALIFY bool_or(loaded_at >= TIMESTAMP '2019-07-01') OVER (PARTITION BY year(data_venda))
),
totals AS (
    SELECT call_no, try_cast(id_linha::VARCHAR || strftime(data_venda, '%m%Y') AS BIGINT) AS id, id_linha, linha,
        month(data_venda) AS mes_venda, year(data_venda) AS ano_venda, sum(qtd_venda)::BIGINT AS qtd_venda
    FROM states WHERE id IS NOT NULL OR id_linha IS NULL OR data_venda IS NULL GROUP BY ALL
),
stored AS (SELECT * EXCLUDE (call_no) FROM totals WHERE call_no = 1),
source AS (SELECT * EXCLUDE (call_no) FROM totals WHERE call_no = 2),
applied AS (
    SELECT * FROM source
    WHERE NOT EXISTS (SELECT id FROM source WHERE id IN (SELECT id FROM stored) GROUP BY id HAVING count(*) > 1)
)
SELECT stored.id, stored.id_linha, stored.linha, stored.mes_venda, stored.ano_venda,
    if(applied.id IS NULL, stored.qtd_venda, applied.qtd_venda) AS qtd_venda
FROM stored LEFT JOIN applied ON stored.id = applied.id
UNION ALL
SELECT applied.* FROM applied ANTI JOIN stored ON stored.id = applied.id
