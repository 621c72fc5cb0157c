-- uses: metadata_values
SELECT column_name, count(*) FILTER (raw_text <> '') AS n_values,
    count(*) FILTER (is_whole) AS n_whole, count(*) FILTER (is_decimal) AS n_decimal,
    count(*) FILTER (is_date) AS n_date,
    count(*) FILTER (raw_text IN ('True', 'False')) AS n_boolean,
    CASE
        WHEN n_values = 0 THEN 'string'
        WHEN n_boolean = n_values THEN 'boolean'
        WHEN n_whole = n_values THEN 'bigint'
        WHEN n_decimal = n_values THEN 'double'
        WHEN n_date = n_values THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM (DESCRIBE film_metadata) LEFT JOIN metadata_values USING (column_name)
WHERE column_name <> 'row_no'
GROUP BY column_name
