-- uses: wiki_file_elements, metadata_file_rows, rating_file_lines
WITH files AS (
    SELECT 'wiki_files' AS source_table, * FROM wiki_files
    UNION ALL SELECT 'metadata_files', * FROM metadata_files
    UNION ALL SELECT 'rating_files', * FROM rating_files
), tallies AS (
    SELECT source_table, file_no, count(*) FILTER (is_good) AS good,
        count(*) FILTER (NOT is_good) AS bad
    FROM (
        SELECT 'wiki_files' AS source_table, file_no, is_good FROM wiki_file_elements
        UNION ALL SELECT 'metadata_files', file_no, is_good FROM metadata_file_rows
        UNION ALL SELECT 'rating_files', file_no, is_good FROM rating_file_lines
    )
    GROUP BY ALL
)
SELECT source_table, file_no, file_name, good IS NOT NULL AS accepted,
    coalesce(good, 0) AS n_good, coalesce(bad, 0) AS n_set_aside,
    nullif(min(file_no) OVER (PARTITION BY source_table, file_name, file_text), file_no)
        AS resent_of
FROM files LEFT JOIN tallies USING (source_table, file_no)
