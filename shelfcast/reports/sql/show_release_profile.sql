-- Size, listening time, main language and release rhythm of each show's current episodes.
WITH episodes AS (
    SELECT * FROM (SELECT * FROM episode_loads QUALIFY run_no = max(run_no) OVER (PARTITION BY show_id))
    WHERE id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY show_id, id)
),
counted AS (
    SELECT *, count(language) OVER (PARTITION BY show_id, language) AS uses,
        nullif(release_date - lag(release_date) OVER (PARTITION BY show_id ORDER BY release_date), 0) AS gap
    FROM episodes
)
SELECT show_id, count(*) AS episode_count, count(*) FILTER (explicit) AS explicit_count,
    sum(duration_ms)::BIGINT AS total_duration_ms, first(language ORDER BY uses DESC, language) AS main_language,
    min(release_date) AS first_release, max(release_date) AS last_release, median(gap::DOUBLE) AS median_gap_days
FROM counted
GROUP BY show_id
