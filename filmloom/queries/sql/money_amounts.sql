-- The amount in each money text. DuckDB's patterns cannot look ahead, so the places where a
-- " million" or " billion" begins are first marked with a control character.
-- uses: free_texts
WITH patterns AS (
    SELECT '\$[\t-\r\x85\pZ]*\d+\.?\d*[\t-\r\x85\pZ\x01]*[mb]illi?on' AS word,
        '(\$[\t-\r\x85\pZ]*\d{1,3}(?:[,.]\d{3})+)(?:[^\x01]|$)' AS digits,
        '([\t-\r\x85\pZ][mb]illion)' AS unit
), cleaned AS (
    SELECT *, key_name = 'Budget' AS budget,
        if(budget, regexp_replace(raw_text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g'), raw_text)
            AS ranged_text,
        if(budget, regexp_replace(ranged_text, '\[\d+\][\t-\r\x85\pZ]*', '', 'g'), raw_text)
            AS cleaned_text
    FROM free_texts, patterns
    WHERE key_name IN ('Box office', 'Budget')
), marked AS (
    SELECT *,
        regexp_replace(ranged_text, unit, chr(1) || '\1', 'gi') AS marked_ranged,
        regexp_replace(cleaned_text, unit, chr(1) || '\1', 'gi') AS marked_cleaned,
        '(?i)(' || word || ')|' || digits AS either
    FROM cleaned
), found AS (
    SELECT *,
        replace(regexp_extract(marked_cleaned, either, 1), chr(1), '') AS in_words,
        regexp_extract(marked_cleaned, either, 2) AS in_digits
    FROM marked
)
SELECT record_no, key_name, raw_text, ranged_text, cleaned_text,
    regexp_matches(marked_ranged, word, 'i') AS has_word,
    regexp_matches(marked_ranged, digits) AS has_digits,
    nullif(in_words || in_digits, '') AS amount_text,
    CASE
        WHEN in_words <> ''
        THEN regexp_extract(in_words, '[0-9.]+')::DOUBLE * if(in_words ILIKE '%bill%', 1e9, 1e6)
        ELSE try_cast(replace(regexp_extract(in_digits, '[0-9.,]+'), ',', '') AS DOUBLE)
    END AS amount
FROM found
