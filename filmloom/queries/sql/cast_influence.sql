-- uses: film_credits
WITH RECURSIVE partners AS (
    SELECT DISTINCT a.person_name, b.person_name AS partner
    FROM film_credits AS a JOIN film_credits AS b USING (kaggle_id, credit_role)
    WHERE credit_role = 'starring' AND a.person_name <> b.person_name
), people AS (
    SELECT person_name, count(*) AS n_partners, count(*) OVER () AS n_people
    FROM partners
    GROUP BY person_name
), ranks(step, person_name, influence) AS (
    SELECT 0, person_name, 1 / n_people FROM people
    UNION ALL
    SELECT step + 1, partner, 0.15 / n_people + 0.85 * sum(influence / n_partners)
    FROM ranks JOIN people USING (person_name) JOIN partners USING (person_name)
    WHERE step < 10
    GROUP BY step, partner, n_people
)
SELECT person_name, n_partners, influence
FROM ranks JOIN people USING (person_name)
WHERE step = 10
