SELECT column_name, flag_value, count(*) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, flag_value) AS rank_no
FROM (
    SELECT 'adult' AS column_name, adult AS flag_value FROM film_metadata
    UNION ALL
    SELECT 'video', video FROM film_metadata WHERE adult = 'False'
)
WHERE flag_value IS NOT NULL
GROUP BY column_name, flag_value
