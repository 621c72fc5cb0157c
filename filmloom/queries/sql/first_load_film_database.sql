-- uses: build_movies
SELECT 'movies' AS table_name, count(*) AS rows_loaded, count(*) AS rows_stored,
    count(DISTINCT kaggle_id) AS n_films
FROM build_movies
UNION ALL
SELECT 'ratings', count(*), count(*), count(DISTINCT movie_id) FROM ratings
