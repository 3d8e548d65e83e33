-- uses: new_dimensions_records
SELECT record_id, doi, article_title, document_type FROM new_dimensions_records
