-- The rows of the delivered CSV files, in the shape of film_metadata.
-- uses: read_metadata_files
SELECT row_number() OVER (ORDER BY file_no, row_in_file) AS row_no, * EXCLUDE (file_no, row_in_file)
FROM read_metadata_files
