-- The checks of source_measures on the delivered files alone.
-- uses: delivered_records, delivered_rows
WITH wiki_records AS (FROM delivered_records), film_metadata AS (FROM delivered_rows)
SELECT * FROM ({{source_measures}})
