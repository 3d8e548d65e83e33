-- uses: listed_records
SELECT database, record_id, doi, article_title, title_cleaned, institution_ca, suspicious,
       if(exported_at < TIMESTAMPTZ '2023-10-01 00:00:00+00', 1, 2) AS load_no
FROM listed_records
