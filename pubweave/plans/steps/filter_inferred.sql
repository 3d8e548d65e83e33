-- uses: merge_publications
SELECT * FROM merge_publications WHERE database = 'Dimensions' AND institution_ca
