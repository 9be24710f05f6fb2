-- The current episodes with empty text as null.
SELECT nullif(show_id, '') AS show_id, nullif(id, '') AS id, nullif(name, '') AS name,
    nullif(description, '') AS description, release_date, duration_ms, nullif(language, '') AS language, explicit,
    nullif(type, '') AS type
FROM (SELECT * FROM episode_loads QUALIFY run_no = max(run_no) OVER (PARTITION BY show_id))
