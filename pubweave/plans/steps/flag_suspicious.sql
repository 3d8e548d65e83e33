-- uses: listed_records
SELECT database, record_id, title_cleaned, suspicious FROM listed_records
