-- uses: aligned_records
SELECT * FROM aligned_records
WHERE admitted AND doi IS NOT NULL
QUALIFY record_id = min(record_id) OVER (PARTITION BY database, doi)
