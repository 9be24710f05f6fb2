-- Counts of doubtful rows per load.
SELECT load_id, count(*) AS sale_rows,
    count(*) - count(DISTINCT (id_marca, marca, id_linha, linha, data_venda, qtd_venda)) AS repeated_rows,
    count(*) FILTER (id_marca IS NULL OR id_linha IS NULL OR data_venda IS NULL) AS null_key_rows,
    count(*) FILTER (marca IS NULL OR linha IS NULL) AS null_label_rows,
    count(*) FILTER (qtd_venda IS NULL) AS null_quantity_rows,
    count(*) FILTER (qtd_venda < 0) AS negative_rows,
    count(*) FILTER (data_venda > loaded_at::DATE) AS future_rows,
    min(data_venda) AS first_sale, max(data_venda) AS last_sale
FROM sales_fact
GROUP BY load_id
