-- uses: prepare_wos, first_of_doi, place_mentions
WITH only_places AS (
    SELECT record_id, min(place) AS place FROM place_mentions
    GROUP BY record_id
    HAVING count(DISTINCT place) = 1
), kept AS (
    SELECT doi, place, email_addresses, reprint_addresses, count(*) OVER (PARTITION BY place) AS of_place
    FROM (SELECT doi, email_addresses, reprint_addresses FROM prepare_wos
          QUALIFY row_number() OVER (PARTITION BY doi ORDER BY record_id) = 1)
    JOIN (SELECT doi, record_id FROM first_of_doi WHERE database = 'Dimensions') USING (doi)
    JOIN only_places USING (record_id)
), needles AS (
    SELECT doi, place, of_place, 'email' AS evidence,
           '@' || lower(trim(string_split(entry, '@')[-1], ' ')) AS needle
    FROM (SELECT *, unnest(string_split(email_addresses, ';')) AS entry FROM kept)
    WHERE contains(entry, '@') AND needle <> '@'
    UNION
    SELECT doi, place, of_place, 'reprint', lower(trim(entry, ' ')) AS needle
    FROM (SELECT *, unnest(regexp_extract_all(reprint_addresses, '\(corresponding author\),([^,;]*)', 1)) AS entry
          FROM kept)
    WHERE needle <> ''
), derived AS (
    SELECT place, evidence, needle, count(*) AS papers,
           papers / sum(papers) OVER (PARTITION BY evidence, needle) AS needle_precision,
           papers / of_place AS needle_recall
    FROM needles
    GROUP BY place, evidence, needle, of_place
)
SELECT *, EXISTS (
    SELECT 1 FROM institution_rules r JOIN institutions USING (institution_id)
    WHERE institution_name = d.place AND r.evidence = d.evidence AND lower(r.needle) = d.needle) AS known
FROM derived d
WHERE papers >= 3 AND needle_precision >= 0.8
