-- uses: join_film_sources
SELECT *, if(imdb_id IS NULL, 'no_id', 'no_partner') AS reason
FROM (
    SELECT 'wiki' AS source_name, record_no AS source_no, imdb_id, title
    FROM select_film_records
    WHERE imdb_id IS NULL
    UNION ALL
    SELECT 'wiki', record_no, imdb_id, title
    FROM dedup_wiki_films ANTI JOIN clean_metadata USING (imdb_id)
    WHERE imdb_id IS NOT NULL
    UNION ALL
    SELECT 'metadata', row_no, imdb_id, title
    FROM clean_metadata ANTI JOIN join_film_sources USING (row_no)
)
