-- uses: aligned_records
SELECT database, record_id, wos_id, dimensions_url FROM aligned_records
