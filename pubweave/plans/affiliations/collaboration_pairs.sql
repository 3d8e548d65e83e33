-- uses: place_mentions, first_of_title
WITH paper_places AS (
    SELECT DISTINCT record_id, lower(place) AS place
    FROM place_mentions
    WHERE record_id IN (SELECT record_id FROM first_of_title WHERE database = 'Dimensions')
)
SELECT a.place AS place_a, b.place AS place_b, count(*) AS papers
FROM paper_places a JOIN paper_places b ON a.record_id = b.record_id AND a.place < b.place
GROUP BY ALL
