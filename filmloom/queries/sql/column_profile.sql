-- uses: build_movies
WITH counted AS (
    SELECT 'film_metadata' AS table_name, *
    FROM (
        SELECT {'type': typeof(any_value(COLUMNS(*))), 'rows': count(*), 'n': count(COLUMNS(*))}
        FROM film_metadata
    ) UNPIVOT (tally FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ratings', *
    FROM (
        SELECT {'type': typeof(any_value(COLUMNS(*))), 'rows': count(*), 'n': count(COLUMNS(*))}
        FROM (SELECT * REPLACE (nullif(rating, 'NaN'::DOUBLE) AS rating) FROM ratings)
    ) UNPIVOT (tally FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'movies', *
    FROM (
        SELECT {'type': typeof(any_value(COLUMNS(*))), 'rows': count(*), 'n': count(COLUMNS(*))}
        FROM build_movies
    ) UNPIVOT (tally FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    lower(tally.type).replace('varchar[]', 'array<string>').replace('varchar', 'string')
        AS data_type,
    tally.rows AS n_rows, tally.rows - tally.n AS n_null, tally.n AS n_filled
FROM counted
