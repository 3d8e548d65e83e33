WITH sightings AS (
    SELECT wos_id, exported_at, record_id, article_title, document_type, publication_year,
           lower(doi) AS doi, (article_title, document_type, publication_year, lower(doi)) AS state,
           lag(state) OVER (PARTITION BY wos_id ORDER BY exported_at, record_id)
               IS DISTINCT FROM state AS is_new
    FROM wos_records
    WHERE wos_id IS NOT NULL
), numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY wos_id ORDER BY exported_at, record_id))::INT
                  AS version_no
    FROM sightings
)
SELECT wos_id, version_no, article_title, document_type, publication_year, doi,
       count(*) AS sightings, min(exported_at) AS valid_from,
       lead(min(exported_at)) OVER (PARTITION BY wos_id ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY wos_id, version_no, article_title, document_type, publication_year, doi
