-- uses: listed_records, affiliation_verdicts
SELECT record_id, doi, article_title, publisher, dimensions_url, suspicious,
       if(located = 0, 0, local_pieces / located) AS local_share,
       row_number() OVER (PARTITION BY publisher ORDER BY local_share DESC, record_id)
           AS queue_position
FROM listed_records JOIN affiliation_verdicts USING (record_id)
WHERE institution_ca IS NULL
