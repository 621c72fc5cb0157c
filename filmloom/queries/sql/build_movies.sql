-- uses: reconciled_movies
SELECT * EXCLUDE (row_no, video) FROM reconciled_movies
