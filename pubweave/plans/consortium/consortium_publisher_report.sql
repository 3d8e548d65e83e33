-- uses: attribute_all_institutions, listed_records
WITH claims AS (
    SELECT publisher_key, institution_id, basis,
           count(*) OVER (PARTITION BY database, record_id) AS claimants,
           count(DISTINCT (database, record_id)) OVER (PARTITION BY publisher_key) AS claimed_papers
    FROM attribute_all_institutions JOIN listed_records USING (database, record_id)
)
SELECT publisher_key, institution_id, institution_name, count(*) AS papers,
       count(*) FILTER (basis = 'inferred') AS inferred, sum(1 / claimants) AS fractional_papers,
       fractional_papers / max(claimed_papers) AS cost_share
FROM claims LEFT JOIN institutions USING (institution_id)
GROUP BY publisher_key, institution_id, institution_name
