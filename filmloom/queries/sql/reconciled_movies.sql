-- The movies, each with the row_no and the video flag of its metadata row.
-- uses: wrong_matches
SELECT row_no, imdb_id, id AS kaggle_id, m.title, original_title, tagline, belongs_to_collection,
    url AS wikipedia_url, imdb_link,
    if(m.runtime = 0, running_time, m.runtime) AS runtime,
    if(m.budget = 0, w.budget, m.budget) AS budget,
    if(m.revenue = 0, box_office, m.revenue) AS revenue,
    m.release_date, popularity, vote_average, vote_count, genres, original_language, overview,
    spoken_languages, country, m.production_companies, production_countries, distributor,
    producers, director, starring, cinematography, editors, writers, composers, based_on, video
FROM clean_wiki_movies AS w
JOIN clean_metadata AS m USING (imdb_id)
ANTI JOIN wrong_matches USING (row_no)
