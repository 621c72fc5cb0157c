SELECT *
FROM film_metadata
WHERE adult IS DISTINCT FROM 'True' AND adult IS DISTINCT FROM 'False'
