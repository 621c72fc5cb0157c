-- uses: delivered_records, delivered_rows, bulk_load_ratings
WITH wiki_records AS (FROM delivered_records),
    film_metadata AS (FROM delivered_rows),
    ratings AS (FROM bulk_load_ratings)
SELECT * FROM ({{movies_with_ratings}})
