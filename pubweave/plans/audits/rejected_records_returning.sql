-- uses: listed_records, record_fates
SELECT p.record_id AS dim_record_id, p.doi, p.article_title, p.suspicious,
       w.record_id AS wos_record_id, w.document_type AS wos_document_type, f.fate AS wos_fate
FROM listed_records p
JOIN wos_records w ON lower(w.doi) = p.doi
JOIN record_fates f ON f.database = 'WoS' AND f.record_id = w.record_id
WHERE p.database = 'Dimensions'
QUALIFY w.record_id = min(w.record_id) OVER (PARTITION BY p.record_id)
