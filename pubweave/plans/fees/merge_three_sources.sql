-- uses: listed_records, matched_payments
SELECT database, record_id, p.doi, article_title, p.publisher, institution_ca,
       count(payment_id) AS payments
FROM listed_records p LEFT JOIN matched_payments USING (database, record_id)
GROUP BY ALL
UNION ALL
SELECT 'Paid', payment_id, paid_doi, title, publisher, NULL, count(*) OVER (PARTITION BY paid_doi)
FROM matched_payments
WHERE matched_by = 'none' AND paid_doi IS NOT NULL
QUALIFY payment_id = min(payment_id) OVER (PARTITION BY paid_doi)
