-- uses: listed_records
SELECT database, record_id, doi, article_title, title_cleaned FROM listed_records
