-- uses: bulk_load_ratings
SELECT *
FROM (FROM ratings UNION ALL SELECT * EXCLUDE (file_no) FROM bulk_load_ratings)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY epoch_seconds DESC NULLS LAST, rating DESC
) = 1
