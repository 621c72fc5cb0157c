-- uses: metadata_cast_failures
SELECT * REPLACE (
    budget::BIGINT AS budget, id::BIGINT AS id, vote_count::BIGINT AS vote_count,
    popularity::DOUBLE AS popularity, revenue::DOUBLE AS revenue, runtime::DOUBLE AS runtime,
    vote_average::DOUBLE AS vote_average, release_date::DATE AS release_date,
    video IS NOT DISTINCT FROM 'True' AS video
)
FROM (
    SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, adult)), '')
    FROM film_metadata ANTI JOIN metadata_cast_failures USING (row_no)
    WHERE adult = 'False'
)
