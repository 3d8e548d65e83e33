-- uses: affiliation_verdicts
SELECT record_id, all_local FROM affiliation_verdicts WHERE pieces > 0
