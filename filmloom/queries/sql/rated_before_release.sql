-- uses: distinct_movies, timed_ratings
SELECT kaggle_id, release_date, count(*) AS n_ratings,
    count(*) FILTER (rating_date < release_date) AS n_early, min(rating_date) AS first_rated
FROM timed_ratings JOIN distinct_movies ON movie_id = kaggle_id
GROUP BY kaggle_id, release_date
HAVING n_early > 0
