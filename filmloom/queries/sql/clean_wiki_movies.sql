-- uses: dedup_wiki_films, parse_box_office, parse_budget, parse_release_date, parse_running_time
WITH lists AS (
    SELECT record_no,
        max(texts) FILTER (key_name = 'Language') AS languages,
        max(texts) FILTER (key_name = 'Production company(s)') AS production_companies,
        max(texts) FILTER (key_name = 'Country') AS country,
        max(texts) FILTER (key_name = 'Distributor') AS distributor,
        max(texts) FILTER (key_name = 'Producer(s)') AS producers,
        max(texts) FILTER (key_name = 'Director') AS director,
        max(texts) FILTER (key_name = 'Starring') AS starring,
        max(texts) FILTER (key_name = 'Cinematography') AS cinematography,
        max(texts) FILTER (key_name = 'Editor(s)') AS editors,
        max(texts) FILTER (key_name = 'Writer(s)') AS writers,
        max(texts) FILTER (key_name = 'Composer(s)') AS composers,
        max(texts) FILTER (key_name = 'Based on') AS based_on
    FROM merge_synonym_keys
    GROUP BY record_no
)
SELECT film.*, box_office, budget, release_date, running_time, lists.* EXCLUDE (record_no)
FROM select_film_records AS film
SEMI JOIN dedup_wiki_films USING (record_no)
JOIN lists USING (record_no)
LEFT JOIN parse_box_office USING (record_no)
LEFT JOIN parse_budget USING (record_no)
LEFT JOIN parse_release_date USING (record_no)
LEFT JOIN parse_running_time USING (record_no)
