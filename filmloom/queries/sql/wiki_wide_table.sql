-- uses: wiki_cells
SELECT * FROM wiki_cells WHERE kind <> 'null'
