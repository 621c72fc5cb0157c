-- uses: free_texts, date_formats
WITH found AS (
    SELECT record_no, raw_text, nullif(regexp_extract(raw_text, any_format), '') AS date_text,
        regexp_replace(date_text, '[\t-\r\x85\pZ]', ' ', 'g') AS plain
    FROM free_texts,
        (SELECT string_agg(pattern, '|' ORDER BY place) AS any_format FROM date_formats)
    WHERE key_name = 'Release date'
), parsed AS (
    SELECT *,
        CASE
            WHEN plain SIMILAR TO '[A-Z].*' THEN try_strptime(plain, ['%B %d, %Y', '%B %Y'])
            WHEN length(plain) = 4 THEN try_strptime(plain, '%Y')
            ELSE try_strptime(plain[1:4] || '-' || plain[6:7] || '-' || plain[9:10], '%Y-%m-%d')
        END::DATE AS named_day
    FROM found
)
SELECT record_no, raw_text, date_text, if(year(named_day) > 0, named_day, NULL) AS release_date
FROM parsed
