-- uses: aligned_records, record_fates
WITH sightings AS (
    SELECT database, record_id, export_id, coalesce(wos_id, dimensions_url) AS source_id,
           min(export_id) OVER (PARTITION BY database, source_id) AS first_export
    FROM aligned_records
)
SELECT database, export_id, count(*) AS records,
       count(source_id) FILTER (first_export < export_id) AS seen_before,
       count(*) FILTER (fate = 'type') AS dropped_type,
       count(*) FILTER (fate = 'title') AS dropped_title,
       count(*) FILTER (fate = 'doi') AS dropped_doi,
       count(*) FILTER (fate = 'cleaned') AS dropped_cleaned,
       count(*) FILTER (fate = 'kept') AS kept
FROM sightings JOIN record_fates USING (database, record_id)
GROUP BY ALL
