-- uses: delivered_movies, build_movies
WITH versions AS (
    SELECT * REPLACE (round(budget) AS budget, round(revenue) AS revenue)
    FROM (
        SELECT false AS is_new, * FROM build_movies UNION ALL SELECT true, * FROM delivered_movies
    )
), compared AS (
    SELECT film, column_name,
        count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
        list(DISTINCT cell ORDER BY cell) FILTER (is_new)
            <> list(DISTINCT cell ORDER BY cell) FILTER (NOT is_new) AS differs
    FROM (
        SELECT imdb_id AS film, is_new, to_json([COLUMNS(* EXCLUDE (is_new))])::VARCHAR
        FROM versions
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (film, is_new))))
    GROUP BY film, column_name
)
SELECT film AS imdb_id,
    CASE WHEN n_old = 0 THEN 'new' WHEN bool_or(differs) THEN 'changed' ELSE 'same' END
        AS change_kind,
    coalesce(list(column_name ORDER BY column_name) FILTER (differs), []) AS changed_columns,
    n_old, n_new
FROM compared
WHERE n_new > 0
GROUP BY film, n_old, n_new
