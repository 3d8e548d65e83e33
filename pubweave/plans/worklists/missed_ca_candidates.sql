-- uses: prepare_wos
SELECT record_id, doi, reprint_addresses, email_addresses,
       regexp_matches(upper(email_addresses), '\.(TARVENNA|OSKLAB)\.EXAMPLE') IS TRUE
           AS subdomain_email,
       regexp_matches(upper(reprint_addresses), 'TARVENNA|OSKMERE') IS TRUE AS loose_reprint,
       list_bool_and([contains(string_split(part, '[')[1], 'TARVENNA STATE UNIV')
                      FOR part IN string_split(upper(addresses), ']')[2:]]) IS TRUE
           AS all_addresses_local
FROM prepare_wos
WHERE NOT institution_ca AND (subdomain_email OR loose_reprint OR all_addresses_local)
