-- uses: parsed_pieces
SELECT record_id, author_pos, name, location FROM parsed_pieces WHERE list_name = 'authors'
