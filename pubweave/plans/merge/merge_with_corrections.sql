-- uses: flagged_records, affiliation_verdicts
WITH firsts AS (
    SELECT * FROM flagged_records
    WHERE admitted AND NOT (database = 'WoS' AND document_type ILIKE '%book review%')
    QUALIFY article_title IS NULL
         OR record_id = min(record_id) OVER (PARTITION BY database, article_title)
)
SELECT database, record_id, bare_doi AS doi, article_title, document_type, title_cleaned,
       CASE WHEN database = 'WoS' THEN institution_ca WHEN all_local_strict THEN true END
           AS institution_ca,
       greatest(suspicious, regexp_matches(title_cleaned, 'response to|titelbild')::INT)
           AS suspicious
FROM firsts r LEFT JOIN affiliation_verdicts USING (record_id)
WHERE database = 'WoS'
   OR NOT EXISTS (FROM firsts w WHERE w.database = 'WoS' AND w.bare_doi = r.bare_doi)
QUALIFY title_cleaned IS NULL
     OR row_number() OVER (PARTITION BY title_cleaned ORDER BY source_rank, record_id) = 1
