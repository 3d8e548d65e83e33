-- One row per bare DOI among the manual lookups, with the entry that decides.
WITH entries AS (
    SELECT DISTINCT *, lower(regexp_extract(doi, '10\.[0-9]{4,9}/[!-~]+')) AS bare_doi
    FROM ca_lookups
    WHERE bare_doi <> ''
), deciding AS (
    SELECT * FROM entries
    WHERE is_local IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bare_doi ORDER BY looked_up_at DESC, lookup_id DESC) = 1
)
SELECT bare_doi, count(*) AS lookups, d.is_local, d.lookup_id, d.looked_up_at,
       count(DISTINCT e.is_local) = 2 AS disputed
FROM entries e LEFT JOIN deciding d USING (bare_doi)
GROUP BY ALL
