-- uses: build_movies
SELECT movie_id,
    CASE
        WHEN NOT EXISTS (FROM clean_metadata WHERE id = movie_id) THEN 'no_metadata'
        WHEN NOT EXISTS (FROM join_film_sources WHERE kaggle_id = movie_id) THEN 'no_wiki_record'
        ELSE 'wrong_match'
    END AS reason,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings ANTI JOIN build_movies ON movie_id = kaggle_id
WHERE movie_id IS NOT NULL
GROUP BY movie_id
