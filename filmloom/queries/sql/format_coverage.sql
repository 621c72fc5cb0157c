-- uses: unmatched_formats
WITH formats AS (
    SELECT field_name, unnest(format_names) AS format_name
    FROM (VALUES
        ('box_office', ['WORD', 'DIGITS']),
        ('budget', ['WORD', 'DIGITS']),
        ('release_date', ['LONG', 'NUMERIC', 'MONTHLY', 'YEAR']),
        ('running_time', ['MINUTES_FULL', 'MINUTES_LOOSE'])
    ) AS fields(field_name, format_names)
)
SELECT field_name, format_name, count(record_no) AS n_values,
    count(*) FILTER (is_match) AS n_matched, count(leftover.tested_text) AS n_unmatched_all
FROM formats
LEFT JOIN format_tests USING (field_name, format_name)
LEFT JOIN unmatched_formats AS leftover USING (field_name, record_no)
GROUP BY field_name, format_name
