-- uses: aligned_records
SELECT database, record_id, doi FROM aligned_records
