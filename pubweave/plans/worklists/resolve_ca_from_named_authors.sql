-- uses: listed_records, parsed_pieces
WITH named AS (
    SELECT record_id, bool_or(contains(location, 'Tarvenna State University')) AS is_local
    FROM parsed_pieces
    WHERE list_name = 'corresponding' AND regexp_matches(location, '[^ )]')
    GROUP BY record_id
)
SELECT record_id, doi, coalesce(is_local, p.institution_ca) AS institution_ca,
       CASE WHEN is_local IS NOT NULL THEN 'named' WHEN p.institution_ca THEN 'inferred'
            ELSE 'unresolved' END AS basis
FROM listed_records p LEFT JOIN named USING (record_id)
WHERE database = 'Dimensions'
