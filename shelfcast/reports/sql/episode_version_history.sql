-- Episode versions: a row is valid until the first later run of its show that lacks an equal row.
WITH standing AS (
    SELECT *, (name, description, release_date, duration_ms, language, explicit, type) AS details
    FROM episode_loads WHERE id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY show_id, run_no, id)
),
runs AS (SELECT DISTINCT show_id, run_no FROM episode_loads),
ended AS (
    SELECT *, (
        SELECT min(runs.run_no) FROM runs
        WHERE runs.show_id = this.show_id AND runs.run_no > this.run_no AND NOT EXISTS (
            FROM standing same
            WHERE same.show_id = this.show_id AND same.id = this.id AND same.run_no = runs.run_no
                AND same.details IS NOT DISTINCT FROM this.details
        )
    ) AS to_run
    FROM standing this
)
SELECT show_id, id, name, description, release_date, duration_ms, language, explicit, type, min(run_no) AS from_run, to_run
FROM ended
GROUP BY ALL
