-- DuckDB measures edits in bytes, so each pair is first respelled with one byte per character.
-- uses: unmatched_films
WITH titles AS (
    SELECT *, year(release_date) AS release_year,
        regexp_extract_all(lower(split_part(title, '(', 1)), '[\pL\p{Nd}]') AS letters
    FROM (
        SELECT record_no, title, release_date
        FROM unmatched_films JOIN parse_release_date ON source_no = record_no
        WHERE source_name = 'wiki'
        UNION ALL BY NAME
        SELECT row_no, title, release_date FROM clean_metadata
    )
    WHERE len(letters) >= 5
)
SELECT w.record_no, m.row_no, w.title AS title_wiki, m.title AS title_kaggle,
    levenshtein(
        array_to_string([chr(list_position(w.letters, c)) FOR c IN w.letters], ''),
        array_to_string([chr(coalesce(list_position(w.letters, c), 127)) FOR c IN m.letters], '')
    )::INT AS edit_distance,
    abs(w.release_year - m.release_year)::INT AS year_gap
FROM titles AS w
JOIN titles AS m ON m.release_year BETWEEN w.release_year - 1 AND w.release_year + 1
WHERE w.record_no IS NOT NULL AND m.row_no IS NOT NULL AND edit_distance <= 2
