-- The stored phrase table after a merge that may be refused.
WITH stored AS (SELECT * FROM stored_phrase_episodes),
source AS (
    SELECT id, name, description, release_date, duration_ms, language, explicit, type
    FROM (SELECT * FROM episode_loads QUALIFY run_no = max(run_no) OVER (PARTITION BY show_id))
    WHERE contains(name, 'Casa Verdúmia')
),
applied AS (
    SELECT * FROM source
    WHERE NOT EXISTS (SELECT id FROM source WHERE id IN (SELECT id FROM stored) GROUP BY id HAVING count(*) > 1)
)
SELECT stored.id,
    if(applied.id IS NULL, stored.name, applied.name) AS name,
    if(applied.id IS NULL, stored.description, applied.description) AS description,
    if(applied.id IS NULL, stored.release_date, applied.release_date) AS release_date,
    if(applied.id IS NULL, stored.duration_ms, applied.duration_ms) AS duration_ms,
    if(applied.id IS NULL, stored.language, applied.language) AS language,
    if(applied.id IS NULL, stored.explicit, applied.explicit) AS explicit,
    if(applied.id IS NULL, stored.type, applied.type) AS type
FROM stored LEFT JOIN applied ON stored.id = applied.id
UNION ALL
SELECT applied.* FROM applied ANTI JOIN stored ON stored.id = applied.id
