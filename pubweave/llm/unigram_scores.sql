WITH tokens AS (
    -- The empty string stands for the end token, since no word is empty.
    SELECT doc_id, held_out,
           unnest(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) FILTER (NOT held_out) AS seen,
           (sum(seen) OVER ())::BIGINT AS train_tokens, count(nullif(seen, 0)) OVER () AS words
    FROM tokens
    GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (seen > 0) AS n_known, train_tokens,
       sum(log10((seen + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (words + 1)))) AS base_score
FROM tokens JOIN counts USING (token)
GROUP BY ALL
