-- The least-squares line through the 36 monthly totals of each line-brand pair, from exact sums.
WITH months AS (
    SELECT id_linha, id_marca, date_diff('month', DATE '2017-01-01', data_venda) AS x, coalesce(sum(qtd_venda), 0) AS y
    FROM sales_fact WHERE id_linha IS NOT NULL AND id_marca IS NOT NULL AND year(data_venda) BETWEEN 2017 AND 2019
    GROUP BY ALL
),
sums AS (
    SELECT id_linha, id_marca, count(y) AS active_months, sum(x) AS sx, sum(y) AS sy,
        36 * sum(x * x) - sx * sx AS xx, 36 * sum(x * y) - sx * sy AS xy, 36 * sum(y * y) - sy * sy AS yy
    FROM (SELECT DISTINCT id_linha, id_marca FROM months) CROSS JOIN range(36) axis(x)
    LEFT JOIN months USING (id_linha, id_marca, x)
    GROUP BY id_linha, id_marca
)
SELECT id_linha, id_marca, active_months, xy / xx AS slope, (sy * xx - xy * sx) / (36 * xx) AS intercept,
    xy * xy / nullif(xx * yy, 0) AS r_squared
FROM sums
