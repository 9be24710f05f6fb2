-- The current episodes that name the watched phrase.
SELECT show_id, id, name, description, release_date, duration_ms, language, explicit, type
FROM (SELECT * FROM episode_loads QUALIFY run_no = max(run_no) OVER (PARTITION BY show_id))
WHERE contains(name, 'Casa Verdúmia')
