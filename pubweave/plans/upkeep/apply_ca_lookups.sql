-- uses: listed_records, lookup_verdicts
SELECT database, record_id, doi, coalesce(p.institution_ca, is_local) AS institution_ca,
       CASE WHEN database = 'WoS' THEN 'stated' WHEN p.institution_ca THEN 'inferred'
            WHEN is_local IS NOT NULL THEN 'lookup' ELSE 'unresolved' END AS basis,
       CASE WHEN p.institution_ca IS NULL THEN lookup_id END AS lookup_id
FROM listed_records p LEFT JOIN lookup_verdicts USING (bare_doi)
