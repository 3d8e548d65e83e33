-- uses: flagged_records, listed_records, record_fates
WITH firsts AS (
    SELECT * FROM flagged_records
    WHERE admitted AND exported_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
    QUALIFY article_title IS NULL
         OR record_id = min(record_id) OVER (PARTITION BY database, article_title)
), old_list AS (
    SELECT * FROM firsts r
    WHERE database = 'WoS' OR NOT EXISTS (FROM firsts w WHERE w.database = 'WoS' AND w.doi = r.doi)
    QUALIFY title_cleaned IS NULL
         OR row_number() OVER (PARTITION BY title_cleaned ORDER BY source_rank, record_id) = 1
)
SELECT database, record_id, 'removed' AS change_kind, doi, title_cleaned, institution_ca,
       fate, winner_database, winner_record_id
FROM old_list
JOIN record_fates USING (database, record_id)
ANTI JOIN listed_records USING (database, record_id)
UNION ALL
SELECT database, record_id, 'added', doi, title_cleaned, institution_ca, NULL, NULL, NULL
FROM listed_records ANTI JOIN old_list USING (database, record_id)
