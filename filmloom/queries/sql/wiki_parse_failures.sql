-- uses: money_amounts, parse_release_date, dedup_wiki_films
WITH failures AS (
    SELECT record_no, if(key_name = 'Budget', 'budget', 'box_office') AS field_name, raw_text,
        amount_text AS matched_text, 'several_dots' AS reason
    FROM money_amounts
    WHERE amount_text LIKE '%.%.%'
    UNION ALL
    SELECT record_no, 'release_date', raw_text, date_text, 'impossible_date'
    FROM parse_release_date
    WHERE date_text IS NOT NULL AND release_date IS NULL
)
SELECT record_no, field_name, imdb_id, raw_text, matched_text, reason
FROM failures JOIN dedup_wiki_films USING (record_no)
