-- uses: wrong_matches
WITH companies AS (
    SELECT row_no, bool_or(is_wiki) AS in_wiki, bool_or(NOT is_wiki) AS in_metadata,
        regexp_replace(lower(regexp_replace(company, '\[\d+\]', '', 'g')), '[^\pL\p{Nd}]', '', 'g')
            AS plain
    FROM (
        SELECT row_no, true AS is_wiki, unnest(production_companies_wiki) AS company
        FROM join_film_sources
        UNION ALL
        SELECT row_no, false, unnest(
            regexp_extract_all(production_companies_kaggle, $$'name': ('[^']*'|"[^"]*")$$, 1)
        )
        FROM join_film_sources
    )
    WHERE plain <> ''
    GROUP BY row_no, plain
)
SELECT row_no, imdb_id, count(*) FILTER (in_wiki)::INT AS n_wiki,
    count(*) FILTER (in_metadata)::INT AS n_metadata,
    count(*) FILTER (in_wiki AND in_metadata)::INT AS n_common
FROM join_film_sources ANTI JOIN wrong_matches USING (row_no) LEFT JOIN companies USING (row_no)
GROUP BY row_no, imdb_id
