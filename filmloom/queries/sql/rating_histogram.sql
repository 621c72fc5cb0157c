WITH span AS (
    SELECT if(min(rating) = max(rating), 0.5, 0) AS margin,
        min(rating) - margin AS low, max(rating) + margin AS high
    FROM ratings
    WHERE isfinite(rating)
    HAVING count(*) > 0
), bins AS (
    SELECT bin_no::INT AS bin_no, low + (high - low) * (bin_no - 1) / 10 AS lower_edge,
        low + (high - low) * bin_no / 10 AS upper_edge
    FROM span, generate_series(1, 10) AS numbers(bin_no)
)
SELECT bins.*, count(rating) AS n_ratings
FROM bins LEFT JOIN ratings
    ON isfinite(rating) AND rating >= lower_edge AND (rating < upper_edge OR bin_no = 10)
GROUP BY ALL
