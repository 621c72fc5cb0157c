-- uses: rating_file_lines
SELECT file_no, fields[1]::BIGINT AS user_id, fields[2]::BIGINT AS movie_id,
    fields[3]::DOUBLE AS rating, fields[4]::BIGINT AS epoch_seconds
FROM rating_file_lines
WHERE is_good
