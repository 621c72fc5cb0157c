-- uses: read_metadata_files, delivered_rows, clean_metadata
WITH delivered AS (
    WITH film_metadata AS (FROM delivered_rows) SELECT * FROM ({{clean_metadata}})
), files AS (
    SELECT row_number() OVER (ORDER BY file_no, row_in_file) AS row_no, file_no
    FROM read_metadata_files
), offered AS (
    SELECT * EXCLUDE (row_no), NULL::BIGINT AS file_no FROM clean_metadata
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
    UNION ALL
    SELECT * EXCLUDE (row_no) FROM delivered JOIN files USING (row_no)
    QUALIFY row_number() OVER (PARTITION BY id, file_no ORDER BY row_no DESC) = 1
), starts AS (
    SELECT * FROM (SELECT *, row(*COLUMNS(* EXCLUDE (file_no))) AS film FROM offered)
    WHERE id IS NOT NULL
    QUALIFY film IS DISTINCT FROM lag(film) OVER (PARTITION BY id ORDER BY file_no NULLS FIRST)
)
SELECT id, (row_number() OVER in_order)::INT AS version_no, file_no AS from_file,
    lead(file_no) OVER in_order AS to_file, * EXCLUDE (id, file_no, film)
FROM starts
WINDOW in_order AS (PARTITION BY id ORDER BY file_no NULLS FIRST)
