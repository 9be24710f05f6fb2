-- Episodes added, removed or edited between a show's neighbouring runs.
WITH standing AS (
    SELECT * FROM episode_loads WHERE id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY show_id, run_no, id)
),
steps AS (
    SELECT *, lag(run_no) OVER (PARTITION BY show_id ORDER BY run_no) AS prev_run_no
    FROM (SELECT DISTINCT show_id, run_no FROM episode_loads) QUALIFY prev_run_no IS NOT NULL
),
earlier AS (
    SELECT steps.*, standing.* EXCLUDE (show_id, run_no)
    FROM steps JOIN standing ON standing.show_id = steps.show_id AND standing.run_no = prev_run_no
),
later AS (SELECT * FROM steps JOIN standing USING (show_id, run_no))
SELECT show_id, run_no, id, prev_run_no,
    CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed' ELSE 'edited' END AS change_type,
    if(change_type = 'edited', concat_ws(',',
        if(earlier.name IS DISTINCT FROM later.name, 'name', NULL),
        if(earlier.description IS DISTINCT FROM later.description, 'description', NULL),
        if(earlier.release_date IS DISTINCT FROM later.release_date, 'release_date', NULL),
        if(earlier.duration_ms IS DISTINCT FROM later.duration_ms, 'duration_ms', NULL),
        if(earlier.language IS DISTINCT FROM later.language, 'language', NULL),
        if(earlier.explicit IS DISTINCT FROM later.explicit, 'explicit', NULL),
        if(earlier.type IS DISTINCT FROM later.type, 'type', NULL)
    ), NULL) AS changed_fields
FROM earlier FULL JOIN later USING (show_id, run_no, prev_run_no, id)
WHERE changed_fields IS DISTINCT FROM ''
