-- uses: aligned_records, listed_records
SELECT r.journal_key, count(*) FILTER (database = 'WoS') AS wos_rows,
       count(*) FILTER (database = 'Dimensions') AS dim_rows,
       CASE WHEN wos_rows > 0 AND dim_rows > 0 THEN 'both' WHEN wos_rows > 0 THEN 'wos_only'
            ELSE 'dimensions_only' END AS coverage,
       count(p.record_id) FILTER (database = 'Dimensions') AS added,
       count(*) FILTER (database = 'Dimensions' AND institution_ca) AS added_local
FROM aligned_records r LEFT JOIN listed_records p USING (database, record_id)
WHERE r.admitted AND r.journal_key <> ''
GROUP BY r.journal_key
