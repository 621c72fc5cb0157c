-- uses: alternate_titles
-- Each key and the keys that mean the same, strongest first.
WITH synonyms(target, sources) AS (VALUES
    ('Composer(s)', ['Theme music composer', 'Music by']),
    ('Country', ['Country of origin']),
    ('Director', ['Directed by']),
    ('Distributor', ['Distributed by']),
    ('Editor(s)', ['Edited by']),
    ('Producer(s)', ['Producer', 'Produced by']),
    ('Production company(s)', ['Productioncompany ', 'Productioncompanies ']),
    ('Release date', ['Released', 'Release Date', 'Original release']),
    ('Running time', ['Length']),
    ('Writer(s)', ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by'])
)
SELECT record_no, coalesce(target, cell.key_name) AS key_name, kind, texts
FROM wiki_cells AS cell
SEMI JOIN select_film_records USING (record_no)
ANTI JOIN alternate_titles USING (record_no, key_name)
LEFT JOIN synonyms ON list_contains(sources, cell.key_name)
QUALIFY row_number() OVER (
    PARTITION BY record_no, coalesce(target, cell.key_name)
    ORDER BY list_position(sources, cell.key_name) NULLS LAST
) = 1
