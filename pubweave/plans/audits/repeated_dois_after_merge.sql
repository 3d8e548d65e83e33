-- uses: listed_records
SELECT database, record_id, bare_doi, doi, article_title,
       count(*) OVER (PARTITION BY bare_doi) AS copies,
       row_number() OVER (PARTITION BY bare_doi ORDER BY source_rank, record_id) = 1 AS preferred
FROM listed_records
WHERE bare_doi IS NOT NULL
QUALIFY copies > 1
