-- uses: listed_records
SELECT ['publisher_year', 'publisher', 'year', 'all'][grouping(publisher_key, publication_year) + 1]
           AS grain,
       publisher_key, publication_year, count(*) AS papers,
       count(*) FILTER (database = 'WoS' AND institution_ca) AS local_stated,
       count(*) FILTER (database = 'Dimensions' AND institution_ca) AS local_inferred,
       count(*) FILTER (NOT institution_ca) AS not_local,
       count(*) FILTER (institution_ca IS NULL) AS unresolved,
       count(*) FILTER (suspicious = 1) AS suspicious
FROM listed_records
GROUP BY CUBE (publisher_key, publication_year)
