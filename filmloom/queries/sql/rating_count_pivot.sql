-- uses: rating_counts
SELECT movie_id,
    max(n) FILTER (rating = 0.5) AS rating_0_5, max(n) FILTER (rating = 1) AS rating_1_0,
    max(n) FILTER (rating = 1.5) AS rating_1_5, max(n) FILTER (rating = 2) AS rating_2_0,
    max(n) FILTER (rating = 2.5) AS rating_2_5, max(n) FILTER (rating = 3) AS rating_3_0,
    max(n) FILTER (rating = 3.5) AS rating_3_5, max(n) FILTER (rating = 4) AS rating_4_0,
    max(n) FILTER (rating = 4.5) AS rating_4_5, max(n) FILTER (rating = 5) AS rating_5_0,
    sum(n) FILTER (rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))::BIGINT AS other_scores,
    (SELECT count(DISTINCT rating) FROM rating_counts) AS n_score_columns
FROM rating_counts AS counts(movie_id, rating, n)
GROUP BY movie_id
