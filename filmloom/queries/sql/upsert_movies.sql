-- uses: delivered_movies, build_movies
SELECT * FROM build_movies ANTI JOIN delivered_movies USING (imdb_id)
UNION ALL
SELECT * FROM delivered_movies
