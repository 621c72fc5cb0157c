-- uses: reconciled_movies
SELECT * EXCLUDE (video) FROM reconciled_movies
