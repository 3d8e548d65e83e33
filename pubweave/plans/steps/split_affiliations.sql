SELECT record_id, len(split)::INT AS pieces, split[1] AS first_piece, split[-1] AS last_piece
FROM (SELECT record_id, string_split(authors_affiliations, ');') AS split FROM dim_records)
