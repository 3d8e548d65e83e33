-- uses: first_of_doi
SELECT doi, w.record_id AS wos_record_id, d.record_id AS dim_record_id,
       (w.title_cleaned <> d.title_cleaned) IS TRUE AS title_differs,
       (w.journal_key <> d.journal_key) IS TRUE AS journal_differs,
       (w.publication_year <> d.publication_year) IS TRUE AS year_differs
FROM first_of_doi w JOIN first_of_doi d USING (doi)
WHERE w.database = 'WoS' AND d.database = 'Dimensions'
  AND (title_differs OR journal_differs OR year_differs)
