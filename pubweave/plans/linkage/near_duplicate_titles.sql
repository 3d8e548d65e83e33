-- uses: listed_records
WITH titles AS (
    SELECT database, record_id, row_number() OVER (ORDER BY source_rank, record_id) AS place,
           list_distinct(regexp_extract_all(title_lower, '[\pL0-9]+')) AS words
    FROM listed_records
), uses AS (
    SELECT database, record_id, place, len(words) AS size, unnest(words) AS word
    FROM titles
    WHERE len(words) >= 5
)
SELECT a.database AS database_a, a.record_id AS record_id_a,
       b.database AS database_b, b.record_id AS record_id_b,
       count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
FROM uses a JOIN uses b ON a.word = b.word AND a.place < b.place
GROUP BY ALL
HAVING similarity >= 0.8
