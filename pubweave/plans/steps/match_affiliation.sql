-- uses: author_affiliations
SELECT record_id, author_pos, location, contains(location, 'Tarvenna State University') AS is_local
FROM author_affiliations
