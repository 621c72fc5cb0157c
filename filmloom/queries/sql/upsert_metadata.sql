-- uses: delivered_rows, clean_metadata
WITH offered AS (
    SELECT *, false AS is_delivered FROM clean_metadata
    UNION ALL
    (WITH film_metadata AS (FROM delivered_rows) SELECT *, true FROM ({{clean_metadata}}))
)
SELECT * EXCLUDE (row_no, is_delivered),
    CASE
        WHEN NOT is_delivered THEN 'kept'
        WHEN bool_and(is_delivered) OVER (PARTITION BY id) THEN 'inserted'
        ELSE 'replaced'
    END AS origin
FROM offered
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY is_delivered DESC, if(is_delivered, -row_no, row_no)
) = 1
