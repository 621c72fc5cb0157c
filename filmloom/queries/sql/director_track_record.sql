-- uses: film_credits, film_rating_summary
SELECT person_name, kaggle_id, row_number() OVER career AS film_no, release_date,
    (release_date - lag(release_date) OVER career)::INT AS days_since_previous,
    coalesce(sum(revenue) FILTER (revenue > 0) OVER earlier, 0) AS earlier_revenue,
    mean_rating, avg(mean_rating) OVER earlier AS earlier_mean_rating
FROM film_credits JOIN distinct_movies USING (kaggle_id) JOIN film_rating_summary USING (kaggle_id)
WHERE credit_role = 'director' AND release_date IS NOT NULL
WINDOW career AS (PARTITION BY person_name ORDER BY release_date, kaggle_id),
    earlier AS (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
