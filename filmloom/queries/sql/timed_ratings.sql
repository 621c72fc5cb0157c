-- The valid ratings with a plausible time, and their UTC day.
-- uses: valid_ratings
SELECT *, DATE '1970-01-01' + (epoch_seconds // 86400)::INT AS rating_date
FROM valid_ratings
WHERE epoch_seconds BETWEEN 1 AND 4102444799
