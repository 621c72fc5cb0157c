-- Odd steps fit the films' biases and even steps the users'.
-- uses: valid_ratings
WITH RECURSIVE centred AS (
    SELECT *, avg(rating) OVER () AS overall FROM valid_ratings
), both_ways AS (
    SELECT 0 AS parity, user_id AS known, movie_id AS fitted, rating - overall AS gap FROM centred
    UNION ALL
    SELECT 1, movie_id, user_id, rating - overall FROM centred
), biases(step, id, bias) AS (
    SELECT DISTINCT 0, user_id, 0::DOUBLE FROM valid_ratings
    UNION ALL
    SELECT step + 1, fitted, sum(gap - bias) / (count(*) + 10)
    FROM biases JOIN both_ways ON known = id AND parity = step % 2
    WHERE step < 9
    GROUP BY step, fitted
)
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
    any_value(overall + bias) AS adjusted_rating
FROM centred JOIN biases ON id = movie_id AND step = 9
GROUP BY movie_id
