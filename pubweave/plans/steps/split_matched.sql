-- uses: prepare_wos
SELECT * FROM prepare_wos WHERE institution_ca
