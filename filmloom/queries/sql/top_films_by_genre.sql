-- uses: film_attributes, film_rating_summary
SELECT entry_name AS genre,
    row_number() OVER (PARTITION BY genre ORDER BY weighted_rating DESC, kaggle_id)::INT AS rank_no,
    kaggle_id, title, n_ratings, weighted_rating
FROM film_attributes JOIN film_rating_summary USING (kaggle_id)
WHERE column_name = 'genres' AND n_ratings > 0
QUALIFY rank_no <= 10
