-- The rows and units by which each further load of a file differs from the one before it.
WITH loads AS (SELECT source_file, load_id, min(loaded_at) AS loaded_at FROM sales_fact GROUP BY ALL),
reloads AS (
    SELECT source_file, load_id, lag(load_id) OVER (PARTITION BY source_file ORDER BY loaded_at, load_id) AS prev_load_id
    FROM loads QUALIFY prev_load_id IS NOT NULL
),
later AS (
    SELECT r.*, id_marca, marca, id_linha, linha, data_venda, qtd_venda
    FROM reloads r JOIN sales_fact s ON s.source_file = r.source_file AND s.load_id = r.load_id
),
earlier AS (
    SELECT r.*, id_marca, marca, id_linha, linha, data_venda, qtd_venda
    FROM reloads r JOIN sales_fact s ON s.source_file = r.source_file AND s.load_id = r.prev_load_id
),
changes AS (
    SELECT *, 1 AS gain FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL
    SELECT *, -1 FROM (FROM earlier EXCEPT ALL FROM later)
)
SELECT source_file, load_id, prev_load_id, count(*) FILTER (gain = 1) AS added_rows,
    count(*) FILTER (gain = -1) AS removed_rows, coalesce(sum(gain * qtd_venda), 0)::BIGINT AS qtd_change
FROM reloads LEFT JOIN changes USING (source_file, load_id, prev_load_id)
GROUP BY ALL
