-- Stretches of months in which a brand kept its usual label.
WITH spellings AS (
    SELECT id_marca, date_trunc('month', data_venda)::DATE AS first_day, marca, count(*) AS uses
    FROM sales_fact WHERE id_marca IS NOT NULL AND marca IS NOT NULL AND data_venda IS NOT NULL GROUP BY ALL
),
months AS (SELECT id_marca, first_day, first(marca ORDER BY uses DESC, marca) AS marca FROM spellings GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY id_marca ORDER BY first_day)
        - row_number() OVER (PARTITION BY id_marca, marca ORDER BY first_day) AS island
    FROM months
),
versions AS (SELECT id_marca, marca, island, min(first_day) AS valid_from, count(*) AS month_count FROM islands GROUP BY ALL)
SELECT id_marca, row_number() OVER in_time AS version_no, marca, valid_from, lead(valid_from) OVER in_time AS valid_to,
    month_count
FROM versions
WINDOW in_time AS (PARTITION BY id_marca ORDER BY valid_from)
