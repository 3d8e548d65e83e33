-- uses: flagged_records
SELECT * FROM flagged_records
WHERE admitted
QUALIFY article_title IS NULL
     OR record_id = min(record_id) OVER (PARTITION BY database, article_title)
