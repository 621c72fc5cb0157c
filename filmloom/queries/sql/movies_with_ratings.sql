-- uses: build_movies, score_counts
SELECT build_movies.*, coalesce(COLUMNS('^rating_.*'), 0)
FROM build_movies LEFT JOIN score_counts USING (kaggle_id)
