-- Each rated film's number of valid ratings at each score.
-- uses: valid_ratings
SELECT movie_id AS kaggle_id,
    count(*) FILTER (rating = 0.5) AS rating_0_5, count(*) FILTER (rating = 1) AS rating_1_0,
    count(*) FILTER (rating = 1.5) AS rating_1_5, count(*) FILTER (rating = 2) AS rating_2_0,
    count(*) FILTER (rating = 2.5) AS rating_2_5, count(*) FILTER (rating = 3) AS rating_3_0,
    count(*) FILTER (rating = 3.5) AS rating_3_5, count(*) FILTER (rating = 4) AS rating_4_0,
    count(*) FILTER (rating = 4.5) AS rating_4_5, count(*) FILTER (rating = 5) AS rating_5_0
FROM valid_ratings
GROUP BY movie_id
