SELECT check_name, n_rows, n_failed
FROM (
    SELECT count(*) AS n_rows,
        n_rows - count(user_id) AS null_user, n_rows - count(movie_id) AS null_movie,
        n_rows - count(rating) AS null_rating, n_rows - count(epoch_seconds) AS null_time,
        count(*) FILTER (rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS off_scale,
        count(*) FILTER (epoch_seconds NOT BETWEEN 1 AND 4102444799) AS bad_time,
        count(*) FILTER (copy_no > 1) AS repeated_row,
        count(*) FILTER (pair_no > 1 AND user_id IS NOT NULL AND movie_id IS NOT NULL)
            AS repeated_pair
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY user_id, movie_id, rating, epoch_seconds) AS copy_no,
            row_number() OVER (PARTITION BY user_id, movie_id) AS pair_no
        FROM ratings
    )
) UNPIVOT (n_failed FOR check_name IN (COLUMNS(* EXCLUDE (n_rows))))
