-- One row per line-brand pair: its latest total under the labels it was first inserted with.
WITH states AS (
    SELECT 1 AS call_no, * FROM sales_fact WHERE loaded_at < TIMESTAMP '2019-07-01'
    UNION ALL
    SELECT 2, * FROM sales_fact
),
counted AS (
    SELECT *, count(linha) OVER (PARTITION BY call_no, id_linha, id_marca, linha) AS line_uses,
        count(marca) OVER (PARTITION BY call_no, id_linha, id_marca, marca) AS brand_uses
    FROM states
),
sources AS (
    SELECT call_no, id_linha, id_marca, first(linha ORDER BY line_uses DESC, linha) AS linha,
        first(marca ORDER BY brand_uses DESC, marca) AS marca, sum(qtd_venda)::BIGINT AS qtd_venda
    FROM counted GROUP BY ALL
)
SELECT id_linha, id_marca, first(linha ORDER BY call_no) AS linha, first(marca ORDER BY call_no) AS marca,
    last(qtd_venda ORDER BY call_no) AS qtd_venda, min(call_no)::BIGINT AS inserted_in
FROM sources
GROUP BY ALL
