-- uses: listed_records, author_affiliations, affiliation_verdicts
SELECT DISTINCT database, record_id, institution_id, 'stated' AS basis
FROM (SELECT database, record_id,
             upper(email_addresses) AS email, upper(reprint_addresses) AS reprint
      FROM listed_records WHERE database = 'WoS')
JOIN (SELECT * REPLACE (upper(needle) AS needle) FROM institution_rules WHERE needle <> '')
  ON contains(CASE evidence WHEN 'email' THEN email WHEN 'reprint' THEN reprint END, needle)
UNION ALL
SELECT 'Dimensions', record_id, institution_id, 'inferred'
FROM author_affiliations
JOIN affiliation_verdicts USING (record_id)
JOIN institution_rules ON evidence = 'affiliation' AND needle <> '' AND contains(location, needle)
WHERE record_id IN (SELECT record_id FROM listed_records WHERE database = 'Dimensions')
GROUP BY record_id, institution_id, located
HAVING count(DISTINCT author_pos) = located
