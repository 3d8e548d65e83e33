-- uses: listed_records
WITH payments AS (
    SELECT DISTINCT payment_id,
           lower(coalesce(regexp_extract_all(doi, '10\.[0-9]{4,9}/[!-~]+')[1],
                          regexp_extract_all(title, '10\.[0-9]{4,9}/[!-~]+')[1])) AS paid_doi,
           nullif(regexp_replace(lower(regexp_replace(title, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
                                 '[^\pL0-9]', '', 'g'), '') AS title_key
    FROM paid_articles
), by_doi AS (
    SELECT payment_id, 'doi' AS route, source_rank, database, record_id
    FROM payments JOIN listed_records ON bare_doi = paid_doi
), by_title AS (
    SELECT payment_id, 'title', source_rank, database, record_id
    FROM payments
    JOIN listed_records ON regexp_replace(title_lower, '[^\pL0-9]', '', 'g') = title_key
    WHERE payment_id NOT IN (SELECT payment_id FROM by_doi)
)
SELECT payment_id, paid_doi, coalesce(route, 'none') AS matched_by,
       count(record_id) OVER (PARTITION BY payment_id) AS candidates, database, record_id
FROM payments LEFT JOIN (FROM by_doi UNION ALL FROM by_title) USING (payment_id)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY source_rank, record_id) = 1
