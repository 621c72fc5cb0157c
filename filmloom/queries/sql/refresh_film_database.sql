-- uses: build_movies
SELECT *, (SELECT count(*) FROM ratings WHERE movie_id = kaggle_id) AS stored_ratings
FROM build_movies
