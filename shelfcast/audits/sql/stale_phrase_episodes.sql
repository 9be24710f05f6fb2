-- Stored phrase ids that no current episode with the phrase has.
WITH episodes AS (SELECT * FROM episode_loads QUALIFY run_no = max(run_no) OVER (PARTITION BY show_id)),
stored AS (SELECT id, count(*) AS stored_rows FROM stored_phrase_episodes GROUP BY id)
SELECT id,
    CASE WHEN id IS NULL THEN 'null_id' WHEN id IN (SELECT id FROM episodes) THEN 'renamed' ELSE 'removed' END AS reason,
    stored_rows,
    (SELECT name FROM episodes WHERE episodes.id = stored.id ORDER BY row_id DESC LIMIT 1) AS current_name,
    (SELECT max(run_no) FROM episode_loads WHERE episode_loads.id = stored.id) AS last_run_no
FROM stored
WHERE NOT EXISTS (FROM episodes WHERE episodes.id = stored.id AND contains(name, 'Casa Verdúmia'))
