-- uses: attribute_all_institutions
WITH RECURSIVE families(head, member) AS (
    SELECT institution_id, institution_id FROM institutions
    UNION
    SELECT head, institution_id FROM families JOIN institutions ON parent_id = member
)
SELECT i.institution_id, institution_name, count(DISTINCT member) AS family_size,
       count(record_id) FILTER (member = head) AS own_papers,
       count(DISTINCT database || record_id) AS family_papers
FROM institutions i
JOIN families ON head = i.institution_id
LEFT JOIN attribute_all_institutions c ON c.institution_id = member
GROUP BY ALL
