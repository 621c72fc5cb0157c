-- uses: valid_ratings
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_films,
    avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating,
    avg(film_mean) AS expected_rating, first(rating ORDER BY uses DESC, rating DESC) AS usual_rating
FROM (
    SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS film_mean,
        count(*) OVER (PARTITION BY user_id, rating) AS uses
    FROM valid_ratings
)
GROUP BY user_id
