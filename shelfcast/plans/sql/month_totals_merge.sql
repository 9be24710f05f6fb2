-- The month table after two merges: all current totals, and the first merge's undated row.
WITH states AS (
    SELECT 1 AS call_no, * FROM sales_fact WHERE loaded_at < TIMESTAMP '2019-07-01'
    UNION ALL
    SELECT 2, * FROM sales_fact
),
totals AS (
    SELECT call_no, strftime(data_venda, '%m%Y')::BIGINT AS id, sum(qtd_venda)::BIGINT AS qtd_venda,
        month(data_venda) AS mes_venda, year(data_venda) AS ano_venda
    FROM states GROUP BY ALL
)
SELECT * EXCLUDE (call_no) FROM totals WHERE call_no = 2 OR id IS NULL
