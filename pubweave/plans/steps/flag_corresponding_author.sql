-- uses: prepare_wos
SELECT record_id, email_addresses, reprint_addresses, institution_ca FROM prepare_wos
