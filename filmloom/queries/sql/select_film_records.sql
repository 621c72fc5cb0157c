-- uses: wiki_cells
SELECT record_no, nullif(regexp_extract(imdb_link, 'tt[0-9]{7}'), '') AS imdb_id,
    url, title, imdb_link
FROM (
    SELECT record_no,
        max(texts[1]) FILTER (key_name = 'url' AND kind = 'string') AS url,
        max(texts[1]) FILTER (key_name = 'title' AND kind = 'string') AS title,
        max(texts[1]) FILTER (key_name = 'imdb_link' AND kind = 'string') AS imdb_link
    FROM wiki_cells
    GROUP BY record_no
    HAVING bool_or(key_name IN ('Director', 'Directed by'))
        AND bool_or(key_name = 'imdb_link')
        AND NOT bool_or(key_name = 'No. of episodes')
)
