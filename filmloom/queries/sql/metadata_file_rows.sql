-- The rows of each accepted CSV file, the header being row 0. Split at its quotes, a text is
-- outside them in every other piece; there, commas and line ends become control characters.
WITH marked AS (
    SELECT file_no, string_split(file_text, '"') AS pieces,
        array_to_string([
            if(i % 2 = 0, piece, regexp_replace(piece, '\r?\n', chr(30), 'g').replace(',', chr(31)))
            FOR piece, i IN pieces
        ], '"') AS marked_text
    FROM metadata_files
    WHERE len(pieces) % 2 = 1
), split AS (
    SELECT file_no,
        [
            [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN string_split(line, chr(31))]
            FOR line IN string_split(marked_text, chr(30)) IF line <> ''
        ] AS lines
    FROM marked
)
SELECT *, if(row_in_file > 0, len(fields) <= len(header), NULL) AS is_good
FROM (
    SELECT file_no, lines[1] AS header, unnest(lines) AS fields,
        generate_subscripts(lines, 1) - 1 AS row_in_file
    FROM split
    WHERE list_has_all(
        lines[1],
        (SELECT list(column_name) FROM (DESCRIBE main.film_metadata) WHERE column_name <> 'row_no')
    )
)
