-- uses: matched_payments
SELECT database, record_id, unlisted_doi, currency_key, count(*) FILTER (amount > 0) AS charges,
       count(*) FILTER (amount < 0) AS refunds, sum(amount)::DECIMAL(20, 2) AS net_amount,
       (sum(amount) - max(amount) FILTER (stands))::DECIMAL(20, 2) AS overpaid,
       min(payment_id) AS first_payment_id, max(payment_id) AS last_payment_id
FROM (
    SELECT *, amount > 0 AND row_number() OVER (alike ORDER BY amount DESC)
                             > count(*) FILTER (amount < 0) OVER alike AS stands
    FROM (SELECT *, if(matched_by = 'none', paid_doi, NULL) AS unlisted_doi FROM matched_payments)
    WHERE matched_by = 'doi' OR candidates = 1 OR unlisted_doi IS NOT NULL
    WINDOW alike AS (PARTITION BY database, record_id, unlisted_doi, currency_key, abs(amount))
)
GROUP BY ALL
HAVING count(*) FILTER (stands) >= 2 AND overpaid > 0
