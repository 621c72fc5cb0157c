-- uses: merge_synonym_keys, dedup_wiki_films
WITH filled AS (
    SELECT key_name AS column_name, count(n_records) FILTER (kind <> 'null') AS n
    FROM merge_synonym_keys LEFT JOIN dedup_wiki_films USING (record_no)
    WHERE key_name NOT IN ('imdb_id', 'alt_titles')
    GROUP BY key_name
    UNION ALL
    SELECT 'imdb_id', count(imdb_id) FROM dedup_wiki_films
    UNION ALL
    SELECT 'alt_titles', count(*) FROM dedup_wiki_films SEMI JOIN alternate_titles USING (record_no)
)
SELECT column_name, n_rows, n_rows - n AS n_null, 10 * n_null < 9 * n_rows AS kept
FROM filled, (SELECT count(*) AS n_rows FROM dedup_wiki_films)
