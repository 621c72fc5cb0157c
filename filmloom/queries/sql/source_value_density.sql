-- uses: join_film_sources
SELECT comparison, try_cast(floor(x / width) AS BIGINT) AS x_cell,
    try_cast(floor(y / width) AS BIGINT) AS y_cell, count(*) AS n_films
FROM join_film_sources, LATERAL (VALUES
    ('runtime', coalesce(running_time, 0), coalesce(runtime, 0), 10),
    ('budget', coalesce(budget_wiki, 0), coalesce(budget_kaggle, 0), 10000000),
    ('revenue', coalesce(box_office, 0), coalesce(revenue, 0), 100000000),
    ('revenue_zoom', if(box_office < 1e9, box_office, NULL), coalesce(revenue, 0), 10000000),
    ('release_year', year(release_date_wiki), year(release_date_kaggle), 1)
) AS points(comparison, x, y, width)
WHERE x_cell IS NOT NULL AND y_cell IS NOT NULL
GROUP BY ALL
