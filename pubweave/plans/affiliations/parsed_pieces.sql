-- The pieces of both packed lists of each Dimensions record, with name and location.
WITH lists AS (
    SELECT record_id, 'authors' AS list_name, authors_affiliations AS packed FROM dim_records
    UNION ALL
    SELECT record_id, 'corresponding', corresponding_authors FROM dim_records
), pieces AS (
    SELECT record_id, list_name, unnest(string_split(packed, ');')) AS piece,
           (generate_subscripts(string_split(packed, ');'), 1) - 1)::INT AS author_pos
    FROM lists
)
SELECT *,
       regexp_extract_all(piece, '(.*)[\t-\r\x{85}\pZ]\((.*)', 1)[1] AS name,
       regexp_extract_all(piece, '(.*)[\t-\r\x{85}\pZ]\((.*)', 2)[1] AS location
FROM pieces
