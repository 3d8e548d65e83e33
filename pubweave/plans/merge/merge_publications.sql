-- uses: listed_records
SELECT record_id, authors, author_full_names, article_title, source_title, document_type, addresses,
       reprint_addresses, email_addresses, publisher, issn, eissn, journal_abbreviation,
       journal_iso_abbreviation, publication_year, doi, wos_id, open_access, database,
       institution_ca, dimensions_url, title_cleaned, suspicious
FROM listed_records
