-- uses: timed_ratings
WITH dated AS (
    SELECT *, date_trunc('month', rating_date)::DATE AS month_start,
        min(month_start) OVER (PARTITION BY user_id) AS first_month
    FROM timed_ratings
)
SELECT month_start, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (month_start = first_month) AS n_new_users,
    avg(rating) AS mean_rating,
    sum(sum(rating)) OVER last_year / sum(count(*)) OVER last_year AS trailing_mean
FROM dated
GROUP BY month_start
WINDOW last_year AS (ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
