-- uses: bulk_load_ratings
SELECT movie_id, count(*) FILTER (NOT is_added) AS rows_before,
    count(*) FILTER (is_added) AS rows_added, count(*) AS rows_after
FROM (
    SELECT movie_id, false AS is_added FROM ratings
    UNION ALL
    SELECT movie_id, true
    FROM bulk_load_ratings
    WHERE file_no IN (SELECT min(file_no) FROM rating_files GROUP BY file_name)
)
GROUP BY movie_id
