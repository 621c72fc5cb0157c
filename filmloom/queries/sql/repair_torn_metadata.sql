SELECT h.row_no, t.row_no AS tail_row_no, h.adult, h.belongs_to_collection, h.budget, h.genres,
    h.id, h.imdb_id, h.original_language, h.original_title,
    concat_ws(chr(10), h.overview, t.adult) AS overview, t.belongs_to_collection AS popularity,
    t.budget AS production_companies, t.genres AS production_countries, t.id AS release_date,
    t.imdb_id AS revenue, t.original_language AS runtime, t.original_title AS spoken_languages,
    t.overview AS tagline, t.popularity AS title, t.production_companies AS video,
    t.production_countries AS vote_average, t.release_date AS vote_count
FROM film_metadata AS t ASOF JOIN film_metadata AS h ON t.row_no > h.row_no
WHERE coalesce(t.adult, '') NOT IN ('True', 'False')
    AND coalesce(
        h.popularity, h.production_companies, h.production_countries, h.release_date, h.revenue,
        h.runtime, h.spoken_languages, h.tagline, h.title, h.video, h.vote_average, h.vote_count,
        t.revenue, t.runtime, t.spoken_languages, t.tagline, t.title, t.video, t.vote_average,
        t.vote_count
    ) IS NULL
