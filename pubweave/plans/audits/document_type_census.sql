-- uses: aligned_records, listed_records
SELECT database, r.document_type, count(*) AS records, r.admitted, count(p.record_id) AS combined
FROM aligned_records r LEFT JOIN listed_records p USING (database, record_id)
GROUP BY ALL
