-- uses: bulk_load_ratings
SELECT stage, count(stored.stage) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_films, max(epoch_seconds) AS last_epoch,
    ['user_id', 'movie_id', 'rating', 'epoch_seconds'] AS column_names
FROM (VALUES ('before'), ('replaced'), ('cleared')) AS stages(stage)
LEFT JOIN (
    SELECT 'before' AS stage, * FROM ratings
    UNION ALL
    SELECT 'replaced', * EXCLUDE (file_no) FROM bulk_load_ratings
) AS stored USING (stage)
GROUP BY stage
