-- uses: distinct_movies, timed_ratings
SELECT if(rating_date < release_date, -1, (rating_date - release_date) // 365)::INT AS age_years,
    count(*) AS n_ratings, count(DISTINCT movie_id) AS n_films, avg(rating) AS mean_rating
FROM timed_ratings JOIN distinct_movies ON movie_id = kaggle_id
WHERE release_date IS NOT NULL
GROUP BY age_years
