-- uses: parsed_pieces
SELECT record_id, author_pos, piece, name, location FROM parsed_pieces WHERE list_name = 'authors'
