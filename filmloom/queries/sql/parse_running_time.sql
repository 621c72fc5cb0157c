-- uses: free_texts
SELECT record_no, raw_text,
    try_cast(parts.h AS DOUBLE) AS hours_part,
    try_cast(parts.e AS DOUBLE) AS extra_minutes,
    try_cast(parts.m AS DOUBLE) AS plain_minutes,
    coalesce(nullif(plain_minutes, 0), 60 * coalesce(hours_part, 0) + coalesce(extra_minutes, 0))
        AS running_time
FROM (
    SELECT *,
        regexp_extract(
            raw_text,
            replace('(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m', '\s', '[\t-\r\x85\pZ]'),
            ['h', 'e', 'm']
        ) AS parts
    FROM free_texts
    WHERE key_name = 'Running time'
)
