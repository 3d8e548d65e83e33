-- uses: prepare_wos, first_of_doi, affiliation_verdicts
WITH compared AS (
    SELECT truth, unnest(['default', 'strict']) AS rule_name,
           unnest([all_local, all_local_strict]) AS claim
    FROM (SELECT doi, arg_min(institution_ca, record_id) AS truth FROM prepare_wos GROUP BY doi)
    JOIN first_of_doi USING (doi)
    JOIN affiliation_verdicts USING (record_id)
    WHERE database = 'Dimensions'
)
SELECT rule_name, count(truth) AS papers, count(*) FILTER (truth) AS truly_local,
       count(*) FILTER (claim) AS claimed, count(*) FILTER (claim AND truth) AS confirmed,
       confirmed / nullif(claimed, 0) AS claim_precision,
       confirmed / nullif(truly_local, 0) AS claim_recall
FROM (VALUES ('default'), ('strict')) rules(rule_name) LEFT JOIN compared USING (rule_name)
GROUP BY rule_name
