-- uses: wiki_cells
SELECT key_name, count(*) AS n_records,
    count(*) FILTER (kind = 'string') AS n_string, count(*) FILTER (kind = 'list') AS n_list,
    count(*) FILTER (kind = 'null') AS n_null, count(*) FILTER (kind = 'other') AS n_other,
    min(record_no) AS first_record_no
FROM wiki_cells
GROUP BY key_name
