-- uses: prepare_wos, new_dimensions_records, listed_records
SELECT (SELECT count(*) FROM prepare_wos WHERE institution_ca) AS wos_matched,
       (SELECT count(*) FROM prepare_wos WHERE NOT institution_ca) AS wos_unmatched,
       (SELECT count(doi) FROM prepare_wos) AS known_dois,
       (SELECT count(*) FROM new_dimensions_records) AS new_records,
       count(*) AS combined,
       count(*) FILTER (database = 'Dimensions' AND institution_ca) AS inferred,
       count(*) FILTER (suspicious = 1) AS suspicious,
       count(*) FILTER (institution_ca IS NULL) AS unresolved
FROM listed_records
