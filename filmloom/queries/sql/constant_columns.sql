-- uses: reconciled_movies
SELECT column_name, n_distinct, n_distinct = 1 AS is_constant
FROM (
    SELECT count(DISTINCT [COLUMNS(* EXCLUDE (row_no))])
    FROM (
        SELECT * REPLACE (round(budget) AS budget, round(revenue) AS revenue) FROM reconciled_movies
    )
) UNPIVOT (n_distinct FOR column_name IN (COLUMNS(*)))
