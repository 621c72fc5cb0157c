-- uses: build_movies
SELECT 'wiki_raw' AS stage, count(*) AS n_rows FROM wiki_records
UNION ALL SELECT 'wiki_objects', count(*) FROM wiki_objects
UNION ALL SELECT 'wiki_films', count(*) FROM select_film_records
UNION ALL SELECT 'wiki_deduplicated', count(*) FROM dedup_wiki_films
UNION ALL SELECT 'metadata_raw', count(*) FROM film_metadata
UNION ALL SELECT 'metadata_not_adult', count(*) FROM film_metadata WHERE adult = 'False'
UNION ALL SELECT 'metadata_clean', count(*) FROM clean_metadata
UNION ALL SELECT 'joined', count(*) FROM join_film_sources
UNION ALL SELECT 'movies', count(*) FROM build_movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
