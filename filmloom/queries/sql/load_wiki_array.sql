-- uses: wiki_objects, dedup_wiki_films
SELECT row_number() OVER (ORDER BY record_no) AS element_no,
    if(json_type(record_json, '$.url') = 'VARCHAR', record_json ->> '$.url', NULL) AS url,
    if(json_type(record_json, '$.title') = 'VARCHAR', record_json ->> '$.title', NULL) AS title,
    list_sort(json_keys(record_json)) AS key_names,
    len([1 FOR sort IN json_type(record_json, '$.*') IF sort = 'ARRAY']) AS n_lists,
    record_no IN (SELECT record_no FROM dedup_wiki_films) AS kept
FROM wiki_objects
