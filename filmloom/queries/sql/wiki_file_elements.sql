-- The elements of each accepted JSON file; a file with an empty array has one row of nulls.
SELECT file_no, element.key::BIGINT + 1 AS element_no, element.type = 'OBJECT' AS is_good,
    element.value AS record_json
FROM (
    FROM wiki_files WHERE CASE WHEN json_valid(file_text) THEN json_type(file_text) = 'ARRAY' END
)
LEFT JOIN json_each(file_text) AS element ON true
