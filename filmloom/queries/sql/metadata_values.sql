-- One row per text cell of the catalogue, with the types that it fits.
SELECT row_no, column_name, raw_text,
    regexp_full_match(trim(raw_text, ' '), '[+-]?\d{1,18}') AS is_whole,
    regexp_full_match(trim(raw_text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND coalesce(isfinite(try_cast(raw_text AS DOUBLE)), false) AS is_decimal,
    regexp_full_match(trim(raw_text, ' '), '\d{4}-\d{2}-\d{2}')
        AND coalesce(year(try_cast(raw_text AS DATE)) > 0, false) AS is_date
FROM film_metadata
UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
