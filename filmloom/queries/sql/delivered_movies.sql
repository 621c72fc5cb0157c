-- The movies that the delivered files give on their own.
-- uses: delivered_records, delivered_rows
WITH wiki_records AS (FROM delivered_records), film_metadata AS (FROM delivered_rows)
SELECT * FROM ({{build_movies}})
