-- uses: distinct_movies
WITH entries AS (
    SELECT kaggle_id, column_name, unnest(found)[10:-2] AS entry_name,
        generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(list_text, $$'name': (?:'[^']*'|"[^"]*")$$) AS found
        FROM distinct_movies UNPIVOT (list_text FOR column_name IN (
            genres, production_companies, production_countries, spoken_languages,
            belongs_to_collection
        ))
    )
)
SELECT kaggle_id, column_name, entry_name, min(place)::INT AS entry_no
FROM entries
WHERE entry_name <> ''
GROUP BY ALL
