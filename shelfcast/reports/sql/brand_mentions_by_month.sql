-- Episodes that name a brand, per month, beside its units.
WITH episodes AS (SELECT * FROM episode_loads QUALIFY run_no = max(run_no) OVER (PARTITION BY show_id)),
spellings AS (SELECT DISTINCT id_marca, marca FROM sales_fact WHERE id_marca IS NOT NULL AND trim(marca, ' ') <> ''),
mentions AS (
    SELECT id_marca, date_trunc('month', release_date)::DATE AS release_month, count(DISTINCT id) AS episode_count,
        count(DISTINCT show_id) AS show_count
    FROM episodes JOIN spellings ON contains(name, marca) WHERE id IS NOT NULL AND release_date IS NOT NULL GROUP BY ALL
),
sold AS (
    SELECT id_marca, date_trunc('month', data_venda)::DATE AS release_month, sum(qtd_venda)::BIGINT AS qtd_venda
    FROM sales_fact GROUP BY ALL
)
SELECT * FROM mentions LEFT JOIN sold USING (id_marca, release_month)
