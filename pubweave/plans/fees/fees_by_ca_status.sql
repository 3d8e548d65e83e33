-- uses: listed_records, matched_payments
SELECT m.publisher_key, currency_key,
       CASE WHEN matched_by = 'none' THEN 'unmatched' WHEN institution_ca THEN 'local'
            WHEN NOT institution_ca THEN 'not_local' ELSE 'unresolved' END AS ca_status,
       count(*) AS payments, count(DISTINCT database || record_id) AS papers,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS net_amount
FROM matched_payments m LEFT JOIN listed_records USING (database, record_id)
GROUP BY ALL
