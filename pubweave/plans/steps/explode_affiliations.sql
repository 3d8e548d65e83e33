-- uses: extract_name_location
SELECT record_id, author_pos, piece FROM extract_name_location
