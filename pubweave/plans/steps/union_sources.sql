-- uses: prepare_wos, new_dimensions_records
SELECT * FROM prepare_wos UNION ALL BY NAME SELECT * FROM new_dimensions_records
