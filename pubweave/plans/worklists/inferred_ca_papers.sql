-- uses: listed_records, affiliation_verdicts
SELECT record_id, doi, article_title, publisher, publication_year, located,
       located = 0 AS no_evidence
FROM listed_records JOIN affiliation_verdicts USING (record_id)
WHERE database = 'Dimensions' AND institution_ca
