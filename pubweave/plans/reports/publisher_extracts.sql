-- uses: listed_records
SELECT publisher_key, database, record_id, nullif(doi, '') AS doi,
       nullif(article_title, '') AS article_title, nullif(source_title, '') AS source_title,
       publication_year, nullif(addresses, '') AS addresses, institution_ca, suspicious
FROM listed_records
