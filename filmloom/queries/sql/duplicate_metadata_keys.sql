-- uses: clean_metadata
WITH versions AS (
    SELECT row_no, id::VARCHAR AS id, imdb_id, row(*COLUMNS(* EXCLUDE (row_no))) AS content
    FROM clean_metadata
)
SELECT key_name, key_text, count(*) AS n_rows, count(DISTINCT content) AS n_versions,
    count(DISTINCT other_key) AS n_other_keys, min(row_no) AS first_row_no
FROM (
    SELECT 'id' AS key_name, id AS key_text, imdb_id AS other_key, row_no, content FROM versions
    UNION ALL
    SELECT 'imdb_id', imdb_id, id, row_no, content FROM versions
)
WHERE key_text IS NOT NULL
GROUP BY key_name, key_text
HAVING count(*) > 1
