-- uses: metadata_file_rows
SELECT *
FROM (
    SELECT file_no, row_in_file, column_name, fields[list_position(header, column_name)] AS field
    FROM (SELECT *, unnest(header) AS column_name FROM metadata_file_rows WHERE is_good)
) PIVOT (
    max(if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan'), NULL, field))
    FOR column_name IN (
        'adult', 'belongs_to_collection', 'budget', 'genres', 'id', 'imdb_id', 'original_language',
        'original_title', 'overview', 'popularity', 'production_companies', 'production_countries',
        'release_date', 'revenue', 'runtime', 'spoken_languages', 'tagline', 'title', 'video',
        'vote_average', 'vote_count'
    )
    GROUP BY file_no, row_in_file
)
