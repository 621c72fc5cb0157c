-- uses: wiki_cells
SELECT source_table,
    row_number() OVER (PARTITION BY source_table ORDER BY source_no)::INT AS rank_no,
    source_no, title, film_ref
FROM (
    SELECT 'wiki_records' AS source_table, record_no AS source_no,
        max(texts[1]) FILTER (key_name = 'title' AND kind = 'string') AS title,
        max(texts[1]) FILTER (key_name = 'imdb_link' AND kind = 'string') AS film_ref
    FROM wiki_records LEFT JOIN wiki_cells USING (record_no)
    GROUP BY record_no
    UNION ALL
    SELECT 'film_metadata', row_no, title, imdb_id FROM film_metadata
)
QUALIFY rank_no <= 5
