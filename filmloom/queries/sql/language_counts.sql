-- uses: wrong_matches
WITH pairs AS (FROM join_film_sources ANTI JOIN wrong_matches USING (row_no))
SELECT source_name, kind, texts, count(*) AS n_films
FROM (
    SELECT 'wiki' AS source_name, coalesce(kind, 'null') AS kind, texts
    FROM pairs LEFT JOIN (FROM merge_synonym_keys WHERE key_name = 'Language') USING (record_no)
    UNION ALL
    SELECT 'metadata', if(original_language IS NULL, 'null', 'string'),
        if(original_language IS NULL, NULL, [original_language])
    FROM pairs
)
GROUP BY ALL
