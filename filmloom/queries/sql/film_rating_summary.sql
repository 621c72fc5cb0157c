-- uses: distinct_movies, valid_ratings
SELECT kaggle_id, title, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating, median(rating) AS median_rating, stddev_samp(rating) AS std_rating,
    (sum(rating) + 10 * (SELECT avg(rating) FROM valid_ratings)) / (count(rating) + 10)
        AS weighted_rating
FROM distinct_movies LEFT JOIN valid_ratings ON movie_id = kaggle_id
GROUP BY kaggle_id, title
