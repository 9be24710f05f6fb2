-- Each line's units in the week before and the week from each day with an episode naming the phrase.
WITH releases AS (
    SELECT release_date, count(DISTINCT id) AS episode_count
    FROM (SELECT * FROM episode_loads QUALIFY run_no = max(run_no) OVER (PARTITION BY show_id))
    WHERE id IS NOT NULL AND contains(name, 'Casa Verdúmia') GROUP BY ALL
)
SELECT release_date, id_linha, episode_count,
    sum(if(data_venda < release_date, qtd_venda, 0))::BIGINT AS qtd_before,
    sum(if(data_venda >= release_date, qtd_venda, 0))::BIGINT AS qtd_after
FROM releases JOIN sales_fact ON data_venda BETWEEN release_date - 7 AND release_date + 6
WHERE id_linha IS NOT NULL AND qtd_venda IS NOT NULL
GROUP BY ALL
