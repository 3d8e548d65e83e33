-- uses: author_affiliations
SELECT record_id, count(author_pos)::INT AS pieces, count(location)::INT AS located,
       (count(*) FILTER (contains(location, 'Tarvenna State University')))::INT AS local_pieces,
       CASE WHEN pieces > 0 THEN local_pieces = located END AS all_local,
       CASE WHEN pieces > 0 THEN local_pieces = pieces END AS all_local_strict
FROM dim_records LEFT JOIN author_affiliations USING (record_id)
GROUP BY record_id
