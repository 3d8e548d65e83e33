-- uses: new_dimensions_records, affiliation_verdicts
SELECT record_id, doi, all_local
FROM new_dimensions_records JOIN affiliation_verdicts USING (record_id)
