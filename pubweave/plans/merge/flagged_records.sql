-- uses: aligned_records, affiliation_verdicts
SELECT r.*,
       CASE WHEN database = 'WoS' THEN coalesce(
                contains(upper(email_addresses), '@TARVENNA.EXAMPLE')
                OR contains(upper(email_addresses), '@OSKLAB.EXAMPLE')
                OR contains(upper(reprint_addresses), 'TARVENNA STATE UNIV')
                OR contains(upper(reprint_addresses), 'OSKMERE, TV'), false)
            WHEN all_local THEN true END AS institution_ca
FROM aligned_records r
LEFT JOIN (SELECT *, 'Dimensions' AS database FROM affiliation_verdicts) USING (database, record_id)
