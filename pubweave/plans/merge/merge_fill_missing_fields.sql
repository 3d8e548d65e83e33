-- uses: aligned_records, listed_records, record_fates
WITH offers AS (
    SELECT winner_database AS database, winner_record_id AS record_id, count(*) AS donors,
           any_value(doi ORDER BY source_rank, r.record_id) AS doi,
           any_value(publisher ORDER BY source_rank, r.record_id) AS publisher,
           any_value(publication_year ORDER BY source_rank, r.record_id) AS publication_year,
           any_value(open_access ORDER BY source_rank, r.record_id) AS open_access,
           any_value(dimensions_url ORDER BY source_rank, r.record_id) AS dimensions_url
    FROM aligned_records r JOIN record_fates USING (database, record_id)
    GROUP BY winner_database, winner_record_id
)
SELECT database, record_id,
       coalesce(p.doi, o.doi) AS doi,
       coalesce(p.publisher, o.publisher) AS publisher,
       coalesce(p.publication_year, o.publication_year) AS publication_year,
       coalesce(p.open_access, o.open_access) AS open_access,
       coalesce(p.dimensions_url, o.dimensions_url) AS dimensions_url,
       coalesce(donors, 0) AS donors,
       (p.doi IS NULL AND o.doi IS NOT NULL)::INT
           + (p.publisher IS NULL AND o.publisher IS NOT NULL)::INT
           + (p.publication_year IS NULL AND o.publication_year IS NOT NULL)::INT
           + (p.open_access IS NULL AND o.open_access IS NOT NULL)::INT
           + (p.dimensions_url IS NULL AND o.dimensions_url IS NOT NULL)::INT AS filled_fields
FROM listed_records p LEFT JOIN offers o USING (database, record_id)
