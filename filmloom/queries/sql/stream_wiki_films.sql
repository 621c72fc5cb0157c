-- uses: clean_wiki_movies
SELECT record_no, film.imdb_id, film.title, box_office, budget, release_date, running_time,
    director, n_records
FROM clean_wiki_movies AS film JOIN dedup_wiki_films USING (record_no)
