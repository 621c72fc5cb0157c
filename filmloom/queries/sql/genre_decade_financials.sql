-- uses: film_attributes
WITH films AS (
    SELECT kaggle_id, (year(release_date) // 10 * 10)::INT AS decade_start, budget, revenue,
        budget > 0 AND revenue > 0 AS priced
    FROM distinct_movies
), by_genre AS (
    SELECT films.*, entry_name AS genre
    FROM films LEFT JOIN (FROM film_attributes WHERE column_name = 'genres') USING (kaggle_id)
)
SELECT group_level, genre, decade_start, count(*) AS n_films, count(*) FILTER (priced) AS n_priced,
    sum(budget) FILTER (priced) AS total_budget, sum(revenue) FILTER (priced) AS total_revenue,
    median(revenue / budget) FILTER (priced) AS median_return
FROM (
    SELECT 'genre_decade' AS group_level, * FROM by_genre
    UNION ALL BY NAME
    SELECT 'genre' AS group_level, * EXCLUDE (decade_start) FROM by_genre
    UNION ALL BY NAME
    SELECT 'all' AS group_level, * EXCLUDE (decade_start) FROM films
)
GROUP BY ALL
