-- uses: join_film_sources
SELECT row_no, column_name, imdb_id, coalesce(other_text, '') <> '' AS other_has_it
FROM join_film_sources, LATERAL (VALUES
    ('title_wiki', title_wiki, title_kaggle),
    ('title_kaggle', title_kaggle, title_wiki),
    ('release_date_wiki', release_date_wiki::VARCHAR, release_date_kaggle::VARCHAR),
    ('release_date_kaggle', release_date_kaggle::VARCHAR, release_date_wiki::VARCHAR)
) AS fields(column_name, own_text, other_text)
WHERE coalesce(own_text, '') = ''
