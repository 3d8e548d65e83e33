-- uses: aligned_records
SELECT database, record_id, article_title, title_cleaned FROM aligned_records
