-- The rows to add to and remove from the stored brand-month table to make it right.
WITH counted AS (
    SELECT try_cast(id_marca::VARCHAR || strftime(data_venda, '%m%Y') AS BIGINT) AS id, *,
        count(marca) OVER (PARTITION BY id_marca, date_trunc('month', data_venda), marca) AS uses
    FROM sales_fact
),
wanted AS (
    SELECT id, id_marca, first(marca ORDER BY uses DESC, marca) AS marca,
        month(data_venda) AS mes_venda, year(data_venda) AS ano_venda, sum(qtd_venda)::BIGINT AS qtd_venda
    FROM counted WHERE id IS NOT NULL GROUP BY ALL
)
SELECT 'add' AS change_type, *, count(*) AS copies FROM (FROM wanted EXCEPT ALL FROM stored_brand_month) GROUP BY ALL
UNION ALL
SELECT 'remove', *, count(*) FROM (FROM stored_brand_month EXCEPT ALL FROM wanted) GROUP BY ALL
