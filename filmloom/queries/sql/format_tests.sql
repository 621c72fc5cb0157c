-- Each kept film's free texts, tested against each format of their field.
-- uses: money_amounts, date_formats, dedup_wiki_films
SELECT record_no, imdb_id, lower(replace(key_name, ' ', '_')) AS field_name,
    tested_text, format_name, is_match
FROM (
    SELECT record_no, key_name, ranged_text AS tested_text,
        unnest(['WORD', 'DIGITS']) AS format_name, unnest([has_word, has_digits]) AS is_match
    FROM money_amounts
    UNION ALL
    SELECT record_no, key_name, raw_text, format_name, regexp_matches(raw_text, pattern)
    FROM free_texts, date_formats
    WHERE key_name = 'Release date'
    UNION ALL
    SELECT record_no, key_name, raw_text, unnest(['MINUTES_FULL', 'MINUTES_LOOSE']),
        unnest([
            regexp_matches(raw_text, '^\d*[\t-\r\x85\pZ]*minutes\n?$', 'i'),
            regexp_matches(raw_text, '^\d*[\t-\r\x85\pZ]*m', 'i')
        ])
    FROM free_texts
    WHERE key_name = 'Running time'
)
JOIN dedup_wiki_films USING (record_no)
