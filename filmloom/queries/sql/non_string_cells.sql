-- uses: free_texts, dedup_wiki_films
SELECT record_no, key_name, kind, len(texts) AS n_strings,
    if(kind = 'list', raw_text, NULL) AS flat_text
FROM free_texts SEMI JOIN dedup_wiki_films USING (record_no)
WHERE kind <> 'string'
