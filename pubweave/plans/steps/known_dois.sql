-- uses: prepare_wos
SELECT record_id, doi FROM prepare_wos WHERE doi IS NOT NULL
