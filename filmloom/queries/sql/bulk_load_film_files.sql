-- uses: validate_deliveries
SELECT source_table, file_no, if(accepted, 'loaded', 'rejected') AS state, n_good, n_set_aside,
    n_good AS n_stored
FROM validate_deliveries
WHERE source_table <> 'rating_files'
