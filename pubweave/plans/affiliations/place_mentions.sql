-- uses: author_affiliations
SELECT record_id, trim(part, ' )') AS place
FROM (SELECT record_id, unnest(string_split(location, ';')) AS part FROM author_affiliations)
WHERE place <> ''
