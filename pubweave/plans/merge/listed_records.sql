-- uses: unblocked_records
SELECT * FROM unblocked_records
QUALIFY title_cleaned IS NULL
     OR row_number() OVER (PARTITION BY title_cleaned ORDER BY source_rank, record_id) = 1
