-- uses: eligible_records
WITH dois AS (
    SELECT min(publication_year) AS publication_year, list(DISTINCT database) AS sources
    FROM eligible_records
    WHERE doi IS NOT NULL
    GROUP BY doi
)
SELECT publication_year, count(*) FILTER (len(sources) = 2) AS in_both,
       count(*) FILTER (sources = ['WoS']) AS wos_only,
       count(*) FILTER (sources = ['Dimensions']) AS dimensions_only,
       (in_both + wos_only) / count(*) AS wos_coverage
FROM dois
GROUP BY publication_year
