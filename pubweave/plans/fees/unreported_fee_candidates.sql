-- uses: listed_records, matched_payments
WITH unpaid AS (
    SELECT database, record_id, doi, article_title, publisher_key, publication_year,
           if(open_access ILIKE '%gold%', 'gold', 'hybrid') AS access_class
    FROM listed_records ANTI JOIN matched_payments USING (database, record_id)
    WHERE institution_ca AND regexp_matches(lower(open_access), 'gold|hybrid')
), titles AS (
    SELECT database, record_id,
           list_distinct([key[i:i + 2] FOR i IN range(1, length(key) - 1)]) AS grams
    FROM (SELECT *, regexp_replace(lower(article_title), '[^\p{L}0-9]+', '', 'g') AS key
          FROM (SELECT database, record_id, article_title FROM unpaid
                UNION ALL SELECT NULL, NULL, title FROM matched_payments WHERE matched_by = 'none'))
    WHERE length(key) >= 20
), likely_paid AS (
    SELECT paper.database, paper.record_id
    FROM titles AS paper, (FROM titles WHERE database IS NULL) AS line
    WHERE len(list_intersect(paper.grams, line.grams))
          / len(list_distinct(paper.grams || line.grams)) >= 0.7
)
SELECT * FROM unpaid ANTI JOIN likely_paid USING (database, record_id)
