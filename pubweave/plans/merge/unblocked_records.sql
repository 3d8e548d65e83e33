-- uses: first_of_title
SELECT * FROM first_of_title r
WHERE database = 'WoS'
   OR NOT EXISTS (FROM first_of_title w WHERE w.database = 'WoS' AND w.doi = r.doi)
