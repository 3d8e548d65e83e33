-- uses: unblocked_records
SELECT record_id, doi, article_title, source_title, publisher, publication_year, open_access,
       document_type, author_full_names, reprint_addresses, addresses, dimensions_url, database,
       institution_ca
FROM unblocked_records
WHERE database = 'Dimensions'
