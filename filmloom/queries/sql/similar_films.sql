-- uses: valid_ratings
WITH audiences AS (
    SELECT movie_id, user_id, count(*) OVER (PARTITION BY movie_id) AS size
    FROM valid_ratings
    GROUP BY movie_id, user_id
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
        n_common / (a.size + b.size - n_common) AS similarity
    FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
    HAVING count(*) >= 3
)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INT
        AS rank_no,
    other_movie_id, n_common, similarity
FROM pairs
QUALIFY rank_no <= 10
