-- uses: distinct_movies
WITH entries AS (
    SELECT kaggle_id, credit_role, generate_subscripts(credits, 1) AS place,
        trim(regexp_replace(unnest(credits), '\[\d+\]', '', 'g'), ' ') AS person_name
    FROM distinct_movies UNPIVOT (credits FOR credit_role IN (
        director, producers, starring, cinematography, editors, writers, composers
    ))
)
SELECT kaggle_id, credit_role, person_name, min(place)::INT AS billing_no
FROM entries
WHERE person_name <> ''
GROUP BY ALL
