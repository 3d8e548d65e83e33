-- uses: listed_records
SELECT publisher_key, publication_year,
       CASE WHEN open_access ILIKE '%gold%' THEN 'gold'
            WHEN open_access ILIKE '%hybrid%' THEN 'hybrid'
            WHEN open_access ILIKE '%bronze%' THEN 'bronze'
            WHEN open_access ILIKE '%green%' THEN 'green'
            ELSE 'closed' END AS access_class,
       count(*) AS papers,
       count(*) / sum(count(*)) OVER (PARTITION BY publisher_key, publication_year) AS share
FROM listed_records
WHERE institution_ca
GROUP BY publisher_key, publication_year, access_class
