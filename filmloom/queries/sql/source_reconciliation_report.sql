-- uses: wrong_matches
WITH compared AS (
    SELECT unnest(['runtime', 'budget', 'revenue']) AS field_name,
        unnest([runtime, budget_kaggle, revenue]) AS m,
        unnest([running_time, budget_wiki, box_office]) AS w, row_no
    FROM join_film_sources ANTI JOIN wrong_matches USING (row_no)
)
SELECT field_name, count(*) FILTER (m <> 0) AS n_kept,
    count(*) FILTER (m = 0 AND w <> 0) AS n_filled,
    count(row_no) FILTER (m IS NULL OR m = 0 AND coalesce(w, 0) = 0) AS n_unknown,
    count(*) FILTER (m <> 0 AND w <> 0) AS n_both,
    count(*) FILTER (m <> 0 AND w <> 0 AND abs(m - w) < 0.5) AS n_close,
    nullif(corr(m, w) FILTER (m <> 0 AND w <> 0), 'NaN'::DOUBLE) AS correlation
FROM (VALUES ('runtime'), ('budget'), ('revenue')) AS fields(field_name)
LEFT JOIN compared USING (field_name)
GROUP BY field_name
