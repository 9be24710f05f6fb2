-- Sale days after their load or over four years before it, with the last same day of the year up to the load.
WITH implausible AS (
    SELECT *, year(loaded_at) - year(data_venda) AS years_off
    FROM sales_fact WHERE data_venda NOT BETWEEN loaded_at::DATE - INTERVAL 4 YEAR AND loaded_at::DATE
)
SELECT load_id, data_venda,
    CASE
        WHEN data_venda = DATE '1970-01-01' THEN NULL
        WHEN data_venda + INTERVAL (years_off) YEAR <= loaded_at THEN data_venda + INTERVAL (years_off) YEAR
        ELSE data_venda + INTERVAL (years_off - 1) YEAR
    END::DATE AS likely_date,
    count(*) AS sale_rows, sum(qtd_venda)::BIGINT AS qtd_venda
FROM implausible
GROUP BY ALL
