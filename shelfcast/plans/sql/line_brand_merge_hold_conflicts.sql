-- The outcome of every stored and every held row in a second line-brand merge.
WITH states AS (
    SELECT 1 AS call_no, * FROM sales_fact WHERE loaded_at < TIMESTAMP '2019-07-01'
    UNION ALL
    SELECT 2, * FROM sales_fact
),
totals AS (
    SELECT call_no, try_cast(id_linha::VARCHAR || id_marca::VARCHAR AS BIGINT) AS id, id_linha, linha, id_marca, marca,
        sum(qtd_venda)::BIGINT AS qtd_venda
    FROM states WHERE id IS NOT NULL OR id_linha IS NULL OR id_marca IS NULL GROUP BY ALL
),
stored AS (SELECT * FROM totals WHERE call_no = 1),
source AS (SELECT *, count(*) OVER (PARTITION BY id) AS rivals FROM totals WHERE call_no = 2)
SELECT if(source.id IS NULL, 'kept', 'updated') AS outcome,
    stored.id, stored.id_linha, stored.linha, stored.id_marca, stored.marca,
    if(source.id IS NULL, stored.qtd_venda, source.qtd_venda) AS qtd_venda
FROM stored LEFT JOIN source ON stored.id = source.id AND rivals = 1
UNION ALL
SELECT 'inserted', id, id_linha, linha, id_marca, marca, qtd_venda FROM source ANTI JOIN stored USING (id)
UNION ALL
SELECT 'held', id, id_linha, linha, id_marca, marca, qtd_venda FROM source SEMI JOIN stored USING (id) WHERE rivals > 1
