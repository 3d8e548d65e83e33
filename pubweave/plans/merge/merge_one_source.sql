-- uses: first_of_title
SELECT lower(database) || '_only' AS run_name, database, record_id, doi, article_title,
       title_cleaned, institution_ca, suspicious
FROM first_of_title
QUALIFY title_cleaned IS NULL
     OR record_id = min(record_id) OVER (PARTITION BY database, title_cleaned)
