SELECT record_id, lower(doi) AS doi, article_title, document_type
FROM wos_records
WHERE document_type IS DISTINCT FROM 'Book Review'
