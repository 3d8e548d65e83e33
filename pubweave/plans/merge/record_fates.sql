-- uses: aligned_records, first_of_title, prepare_wos, listed_records
SELECT r.database, r.record_id,
       CASE WHEN NOT r.admitted THEN 'type'
            WHEN t.record_id <> r.record_id THEN 'title'
            WHEN r.database = 'Dimensions' AND d.record_id IS NOT NULL THEN 'doi'
            WHEN c.database <> r.database OR c.record_id <> r.record_id THEN 'cleaned'
            ELSE 'kept' END AS fate,
       CASE fate WHEN 'title' THEN r.database WHEN 'doi' THEN 'WoS'
                 WHEN 'cleaned' THEN c.database END AS winner_database,
       CASE fate WHEN 'title' THEN t.record_id WHEN 'doi' THEN d.record_id
                 WHEN 'cleaned' THEN c.record_id END AS winner_record_id
FROM aligned_records r
LEFT JOIN first_of_title t ON t.database = r.database AND t.article_title = r.article_title
LEFT JOIN (SELECT doi, min(record_id) AS record_id FROM prepare_wos GROUP BY doi) d ON d.doi = r.doi
LEFT JOIN listed_records c ON c.title_cleaned = r.title_cleaned
