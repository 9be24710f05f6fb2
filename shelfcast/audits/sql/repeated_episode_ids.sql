-- Episode ids with several rows in one run.
SELECT run_no, id, count(*) AS copies, count(DISTINCT show_id) AS show_count,
    count(DISTINCT (name, description, release_date, duration_ms, language, explicit, type)) AS versions,
    count(*) FILTER (contains(name, 'Casa Verdúmia')) AS phrase_copies, phrase_copies > 1 AS breaks_merge
FROM episode_loads
WHERE id IS NOT NULL
GROUP BY run_no, id
HAVING count(*) > 1
