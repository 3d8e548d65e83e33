-- uses: aligned_records
SELECT database, record_id, doi, article_title, title_cleaned, source_title, publisher,
       publication_year, document_type, open_access, author_full_names, addresses
FROM aligned_records
WHERE admitted
