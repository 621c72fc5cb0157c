-- How many values each check of the two film sources tests, and how many fail.
-- uses: prune_sparse_columns, format_coverage, metadata_cast_failures
SELECT 'wiki_nulls' AS check_name, column_name AS item_name, n_rows AS n, n_null AS bad, kept
FROM prune_sparse_columns
UNION ALL
SELECT DISTINCT 'wiki_formats', field_name, n_values, n_unmatched_all, false FROM format_coverage
UNION ALL
SELECT 'metadata_types', typed, (SELECT count(*) FROM film_metadata WHERE adult = 'False'),
    (SELECT count(*) FROM metadata_cast_failures WHERE column_name = typed), false
FROM unnest([
    'id', 'budget', 'vote_count', 'popularity', 'revenue', 'runtime', 'vote_average', 'release_date'
]) AS tested(typed)
