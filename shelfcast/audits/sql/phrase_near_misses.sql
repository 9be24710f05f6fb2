-- Current episodes that mention the phrase, exactly or after folding case, accents and spacing.
WITH folded AS (
    SELECT *, regexp_replace(lower(strip_accents(name)), '[ \t\r\n\x{00A0}]+', ' ', 'g') AS folded_name,
        regexp_replace(lower(strip_accents(description)), '[ \t\r\n\x{00A0}]+', ' ', 'g') AS folded_description
    FROM episode_loads QUALIFY run_no = max(run_no) OVER (PARTITION BY show_id)
)
SELECT row_id, show_id, id, name,
    CASE
        WHEN contains(name, 'Casa Verdúmia') THEN 'exact'
        WHEN contains(folded_name, 'casa verdumia') THEN 'folded'
        WHEN contains(folded_description, 'casa verdumia') THEN 'description'
    END AS match_kind
FROM folded
WHERE match_kind IS NOT NULL
