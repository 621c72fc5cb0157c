-- uses: select_film_records
SELECT record_no, imdb_id, url, title, count(*) OVER (PARTITION BY imdb_id) AS n_records
FROM select_film_records
QUALIFY record_no = min(record_no) OVER (PARTITION BY imdb_id)
