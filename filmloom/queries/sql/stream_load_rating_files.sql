-- uses: bulk_load_ratings
SELECT file_no, count(*) AS n_rows, count(rating) AS n_rated, count(DISTINCT movie_id) AS n_films,
    min(epoch_seconds) AS first_epoch, max(epoch_seconds) AS last_epoch
FROM bulk_load_ratings
GROUP BY file_no
