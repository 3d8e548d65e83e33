-- uses: eligible_records
SELECT title_cleaned, count(DISTINCT doi) AS dois, min(doi) AS first_doi, count(*) AS records,
       count(*) FILTER (database = 'WoS') AS wos_rows,
       min(publication_year) AS first_year, max(publication_year) AS last_year
FROM eligible_records
WHERE title_cleaned IS NOT NULL
GROUP BY title_cleaned
HAVING dois >= 2
