-- uses: prepare_wos
SELECT record_id, doi, article_title, document_type FROM prepare_wos
