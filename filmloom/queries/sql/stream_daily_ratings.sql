-- uses: timed_ratings
SELECT rating_date, count(*) AS n_ratings, avg(rating) AS mean_rating,
    count(*) FILTER (rating <= 2) AS n_low, count(*) FILTER (rating >= 4) AS n_high
FROM timed_ratings
GROUP BY rating_date
