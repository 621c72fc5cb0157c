-- One row per key of each record, with the sort of its value and the strings in it.
-- uses: wiki_objects
SELECT record_no, cell.key AS key_name,
    CASE cell.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null' ELSE 'other'
    END AS kind,
    CASE cell.type
        WHEN 'VARCHAR' THEN [cell.value ->> '$']
        WHEN 'ARRAY' THEN [e ->> '$' FOR e IN cell.value::JSON[] IF json_type(e) = 'VARCHAR']
    END AS texts
FROM wiki_objects, json_each(record_json) AS cell
