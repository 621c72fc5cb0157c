-- uses: reconciled_movies
SELECT * EXCLUDE (row_no, video)
FROM reconciled_movies
WHERE kaggle_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY kaggle_id)
