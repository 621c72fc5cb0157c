-- uses: distinct_movies, score_counts
SELECT kaggle_id, imdb_id, title, coalesce(COLUMNS('^rating_.*'), 0)
FROM distinct_movies LEFT JOIN score_counts USING (kaggle_id)
