-- The non-empty lines of each accepted rating file; is_good is null for the header.
WITH lines AS (
    SELECT file_no, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS all_lines FROM rating_files)
    WHERE all_lines[1] = 'userId,movieId,rating,timestamp'
), split AS (
    SELECT *,
        [
            if(f IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan'), NULL, trim(f, ' '))
            FOR f IN string_split(line, ',')
        ] AS fields
    FROM lines
    WHERE line <> ''
)
SELECT file_no, fields,
    if(line_no = 1, NULL, len(fields) = 4 AND list_bool_and([
        f IS NULL OR if(
            i = 3,
            regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND coalesce(isfinite(try_cast(f AS DOUBLE)), false),
            regexp_full_match(f, '[+-]?\d{1,18}')
        )
        FOR f, i IN fields
    ])) AS is_good
FROM split
