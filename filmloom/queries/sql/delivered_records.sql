-- The objects of the delivered JSON files, in the shape of wiki_records.
-- uses: wiki_file_elements
SELECT row_number() OVER (ORDER BY file_no, element_no) AS record_no, record_json
FROM wiki_file_elements
WHERE is_good
