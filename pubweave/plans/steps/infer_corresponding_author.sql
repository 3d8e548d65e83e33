-- uses: flagged_records
SELECT record_id, doi, institution_ca FROM flagged_records WHERE database = 'Dimensions'
