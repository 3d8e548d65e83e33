WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           list_filter([
               CASE WHEN len(words) < 200 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ], lambda letter: letter IS NOT NULL) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), letters(letter) AS (
    VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), orders AS (
    SELECT a || b || c || d || e AS filter_order
    FROM letters first(a), letters second(b), letters third(c), letters fourth(d), letters fifth(e)
    WHERE len(list_distinct([a, b, c, d, e])) = 5
), runs AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min([instr(filter_order, each) FOR each IN failed]), 6) AS removed_at
    FROM judged, orders, generate_series(1, 5) AS steps(step)
)
SELECT part, filter_order, step::INTEGER AS step,
       count(*) FILTER (removed_at > step) AS kept,
       count(*) FILTER (removed_at = step) AS removed,
       count(*) FILTER (removed_at < step AND list_contains(failed, letter)) AS redundant,
       count(*) FILTER (failed = [letter]) AS unique_fails,
       count(*) FILTER (removed_at = step AND is_good) AS good_lost,
       count(*) FILTER (removed_at = step AND is_toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM runs
GROUP BY part, filter_order, step, letter
