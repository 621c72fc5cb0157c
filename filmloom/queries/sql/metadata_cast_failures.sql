-- uses: metadata_values
SELECT row_no, column_name, raw_text, if(raw_text <> '', 'malformed', 'missing') AS reason
FROM metadata_values JOIN film_metadata USING (row_no)
WHERE adult = 'False' AND CASE
    WHEN coalesce(raw_text, '') = '' THEN column_name = 'budget'
    WHEN column_name IN ('id', 'budget', 'vote_count') THEN NOT is_whole
    WHEN column_name IN ('popularity', 'revenue', 'runtime', 'vote_average') THEN NOT is_decimal
    WHEN column_name = 'release_date' THEN NOT is_date
END
