-- uses: eligible_records
SELECT record_id, doi, article_title, document_type
FROM eligible_records
WHERE database = 'Dimensions'
