-- uses: format_tests
SELECT record_no, field_name, imdb_id, tested_text
FROM format_tests
GROUP BY record_no, field_name, imdb_id, tested_text
HAVING NOT bool_or(is_match)
