-- Line-brand pairs by units, with their running share.
WITH pairs AS (
    SELECT id_linha, id_marca, sum(qtd_venda)::BIGINT AS qtd_venda
    FROM sales_fact WHERE id_linha IS NOT NULL AND id_marca IS NOT NULL GROUP BY ALL HAVING sum(qtd_venda) > 0
)
SELECT *, row_number() OVER ranked AS pair_rank, (sum(qtd_venda) OVER ranked)::BIGINT AS running_qtd,
    sum(qtd_venda) OVER ranked / sum(qtd_venda) OVER () AS running_share
FROM pairs
WINDOW ranked AS (ORDER BY qtd_venda DESC, id_linha, id_marca)
