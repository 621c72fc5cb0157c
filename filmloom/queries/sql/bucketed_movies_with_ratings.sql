-- How the tables are stored changes no row.
-- uses: movies_with_ratings
SELECT * FROM movies_with_ratings
