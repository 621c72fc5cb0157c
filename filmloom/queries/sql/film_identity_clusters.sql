-- uses: select_film_records, clean_metadata
WITH RECURSIVE members AS (
    SELECT *, source_name || source_no AS member
    FROM (
        SELECT 'wiki' AS source_name, record_no AS source_no, imdb_id, 'u' || nullif(url, '') AS own
        FROM select_film_records
        UNION ALL
        SELECT 'metadata', row_no, if(imdb_id SIMILAR TO 'tt[0-9]{7}', imdb_id, NULL), 'i' || id
        FROM clean_metadata
    )
), ties AS (
    SELECT member, unnest([imdb_id, own]) AS tie FROM members
), reached(member, other) AS (
    SELECT member, member FROM members
    UNION
    SELECT reached.member, far.member
    FROM reached JOIN ties AS near ON near.member = other JOIN ties AS far USING (tie)
)
SELECT me.source_name, me.source_no,
    min(peer.source_no) FILTER (peer.source_name = 'wiki') AS first_record_no,
    min(peer.source_no) FILTER (peer.source_name = 'metadata') AS first_row_no,
    count(*) AS n_members, count(DISTINCT peer.imdb_id) AS n_imdb_ids
FROM members AS me JOIN reached USING (member) JOIN members AS peer ON peer.member = other
GROUP BY me.source_name, me.source_no
