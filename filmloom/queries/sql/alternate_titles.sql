-- uses: select_film_records
SELECT *
FROM wiki_cells SEMI JOIN select_film_records USING (record_no)
-- The keys that hold a title in another language or romanisation.
WHERE key_name IN (
    'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn',
    'Japanese', 'Literally', 'Mandarin', 'McCune–Reischauer', 'Original title', 'Polish',
    'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish'
)
