-- Brand ids grouped by the transitive closure of shared labels.
WITH RECURSIVE spellings AS (SELECT DISTINCT id_marca, nullif(trim(marca, ' '), '') AS label FROM sales_fact),
brands AS (SELECT id_marca, sum(qtd_venda) AS sold FROM sales_fact WHERE id_marca IS NOT NULL GROUP BY ALL),
reach(id_marca, other) AS (
    SELECT id_marca, id_marca FROM brands
    UNION
    SELECT reach.id_marca, theirs.id_marca
    FROM reach JOIN spellings ours ON ours.id_marca = reach.other JOIN spellings theirs ON theirs.label = ours.label
)
SELECT id_marca, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(sold) OVER (PARTITION BY group_id))::BIGINT AS group_qtd
FROM brands JOIN (SELECT id_marca, min(other) AS group_id FROM reach GROUP BY ALL) USING (id_marca)
