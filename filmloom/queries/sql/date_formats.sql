-- The four ways in which a date is written, most precise first.
SELECT place, format_name,
    replace(
        pattern,
        'MONTH',
        '(?:January|February|March|April|May|June|July|August|September|October|November|December)'
    ).replace('\s', '[\t-\r\x85\pZ]') AS pattern
FROM (VALUES
    (1, 'LONG', 'MONTH\s[123]\d,\s\d{4}'),
    (2, 'NUMERIC', '\d{4}.[01]\d.[123]\d'),
    (3, 'MONTHLY', 'MONTH\s\d{4}'),
    (4, 'YEAR', '\d{4}')
) AS formats(place, format_name, pattern)
