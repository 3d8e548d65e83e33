WITH dois AS (
    SELECT 'WoS' AS database, record_id, doi FROM wos_records
    UNION ALL
    SELECT 'Dimensions', record_id, doi FROM dim_records
), numbers AS (
    SELECT record_id, 'issn' AS column_name, issn AS number FROM wos_records
    UNION ALL
    SELECT record_id, 'eissn', eissn FROM wos_records
)
SELECT database, record_id, 'doi' AS column_name,
       CASE WHEN doi IS NULL THEN 'missing'
            WHEN regexp_matches(doi, '10\.[0-9]{4,9}/[!-~]+') THEN 'wrapped'
            ELSE 'malformed' END AS fault,
       doi AS raw_value, nullif(lower(regexp_extract(doi, '10\.[0-9]{4,9}/[!-~]+')), '') AS repaired
FROM dois
WHERE regexp_full_match(doi, '10\.[0-9]{4,9}/[!-~]+') IS NOT TRUE
UNION ALL
SELECT 'WoS', record_id, column_name,
       CASE WHEN NOT regexp_full_match(number, '[0-9]{4}-[0-9]{3}[0-9X]') THEN 'malformed'
            WHEN list_sum([(9 - n) * (strpos('0123456789X', replace(number, '-', '')[n]) - 1)
                           FOR n IN range(1, 9)]) % 11 <> 0 THEN 'check_digit' END AS fault,
       number, NULL
FROM numbers
WHERE fault IS NOT NULL
