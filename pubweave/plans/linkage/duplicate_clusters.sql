-- uses: aligned_records
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (ORDER BY source_rank, record_id) AS place
    FROM aligned_records
    WHERE admitted
), keyed AS (
    SELECT place,
           unnest(['doi ' || bare_doi,
                   if(length(title_cleaned) >= 30, 'title ' || title_cleaned, NULL)]) AS link
    FROM numbered
), reached(place, other) AS (
    SELECT place, place FROM numbered
    UNION
    SELECT r.place, b.place
    FROM reached r JOIN keyed a ON a.place = r.other JOIN keyed b ON b.link = a.link
)
SELECT r.database, r.record_id, h.database AS head_database, h.record_id AS head_record_id,
       cluster_size
FROM (SELECT place, min(other) AS head, count(*) AS cluster_size FROM reached GROUP BY place) c
JOIN numbered r ON r.place = c.place
JOIN numbered h ON h.place = c.head
