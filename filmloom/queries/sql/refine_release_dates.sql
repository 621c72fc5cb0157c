-- uses: parse_release_date
WITH patterns AS (
    SELECT string_agg(pattern, '|' ORDER BY place) AS standard,
        regexp_extract(standard, '\(.*?\)') AS month,
        month || ' \d\d?, \d{4}|\b\d\d? ' || month || ' \d{4}|\d{4}[-/.]\d\d[-/.]\d\d' AS complete
    FROM date_formats
), found AS (
    SELECT record_no, raw_text, release_date,
        raw_text.regexp_replace('[\t-\r\x85\pZ]', ' ', 'g')
            .regexp_extract(complete || '|' || standard)
            .regexp_replace('[/.]', '-', 'g') AS date_text
    FROM parse_release_date, patterns
)
SELECT record_no, raw_text, release_date,
    try_strptime(date_text, ['%B %d, %Y', '%d %B %Y', '%Y-%m-%d'])::DATE AS refined_date
FROM found
WHERE refined_date <> release_date
