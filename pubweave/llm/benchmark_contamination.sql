WITH docs AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS width
    FROM benchmark
    WHERE len(words) > 0
), windows AS (
    SELECT item_id, width, words[start:start + width - 1] AS run
    FROM items, generate_series(1, len(words) - width + 1) AS starts(start)
), runs AS (
    SELECT doc_id, start, words[start:start + width - 1] AS run
    FROM (SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS start
          FROM docs, (SELECT DISTINCT width FROM items))
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
