-- Loads whose sorted rows equal those of an earlier load.
WITH loads AS (
    SELECT load_id, min(loaded_at) AS loaded_at, min(source_file) AS source_file, count(*) AS sale_rows,
        sum(qtd_venda)::BIGINT AS surplus_qtd,
        list_sort(list(json_array(id_marca, marca, id_linha, linha, data_venda, qtd_venda)::VARCHAR)) AS content
    FROM sales_fact GROUP BY load_id
)
SELECT load_id, first(load_id) OVER twins AS original_load_id, source_file = first(source_file) OVER twins AS same_file,
    sale_rows, surplus_qtd
FROM loads
WINDOW twins AS (PARTITION BY content ORDER BY loaded_at, load_id)
QUALIFY load_id <> original_load_id
