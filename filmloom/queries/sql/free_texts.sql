-- The money, date and duration cells of the film records, each flattened to one text.
-- uses: merge_synonym_keys
SELECT *, coalesce(array_to_string(texts, ' '), '') AS raw_text
FROM merge_synonym_keys
WHERE key_name IN ('Box office', 'Budget', 'Release date', 'Running time') AND kind <> 'null'
