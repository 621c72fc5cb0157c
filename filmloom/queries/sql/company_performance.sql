-- uses: film_attributes
WITH films AS (
    SELECT kaggle_id, year(release_date)::INT AS release_year,
        if(revenue > 0, revenue, NULL) AS takings,
        sum(takings) OVER (PARTITION BY release_year) AS market
    FROM distinct_movies
    WHERE release_date IS NOT NULL
), portions AS (
    SELECT *, takings / count(*) OVER (PARTITION BY kaggle_id) AS portion
    FROM films JOIN film_attributes USING (kaggle_id)
    WHERE column_name = 'production_companies'
)
SELECT entry_name AS company, release_year, count(*) AS n_films,
    coalesce(sum(portion), 0) AS credited_revenue, credited_revenue / max(market) AS revenue_share
FROM portions
GROUP BY entry_name, release_year
