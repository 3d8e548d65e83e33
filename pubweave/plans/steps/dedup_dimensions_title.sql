-- uses: first_of_title
SELECT record_id, doi, article_title, document_type
FROM first_of_title
WHERE database = 'Dimensions'
