-- Each line's month total as it was known after each month of loading.
WITH arrivals AS (
    SELECT id_linha, date_trunc('month', data_venda)::DATE AS sale_month,
        date_trunc('month', loaded_at)::DATE AS load_month, coalesce(sum(qtd_venda), 0)::BIGINT AS added_qtd
    FROM sales_fact WHERE data_venda IS NOT NULL GROUP BY ALL
),
known AS (
    SELECT *, (sum(added_qtd) OVER (PARTITION BY id_linha, sale_month ORDER BY load_month))::BIGINT AS known_qtd,
        sum(added_qtd) OVER (PARTITION BY id_linha, sale_month) AS final_qtd
    FROM arrivals
)
SELECT id_linha, sale_month, load_month, date_diff('month', sale_month, load_month) AS months_late, added_qtd,
    known_qtd, if(final_qtd > 0, known_qtd / final_qtd, NULL) AS known_share
FROM known
