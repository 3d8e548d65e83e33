-- uses: prepare_wos
SELECT * FROM prepare_wos WHERE NOT institution_ca
