-- uses: prepare_wos
WITH domains AS (
    SELECT DISTINCT record_id, institution_ca, reprint_addresses,
           lower(trim(string_split(entry, '@')[-1], ' ')) AS email_domain
    FROM (SELECT *, unnest(string_split(email_addresses, ';')) AS entry FROM prepare_wos)
    WHERE contains(entry, '@')
)
SELECT email_domain, count(*) AS papers,
       count(*) FILTER (regexp_matches(upper(reprint_addresses), 'TARVENNA STATE UNIV|OSKMERE, TV'))
           AS local_reprints,
       count(*) FILTER (NOT institution_ca) AS unmatched, local_reprints / papers AS local_share
FROM domains
WHERE email_domain <> ''
  AND email_domain NOT LIKE 'tarvenna.example%' AND email_domain NOT LIKE 'osklab.example%'
GROUP BY email_domain
HAVING local_reprints > 0
