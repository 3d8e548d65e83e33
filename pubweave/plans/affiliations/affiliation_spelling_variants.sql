-- uses: place_mentions
-- DuckDB counts edits in bytes, so each pair's non-ASCII letters first become control characters.
WITH pairs AS (
    SELECT place, institution_id, records, lower(place) AS a, lower(institution_name) AS b,
           array_to_string(list_distinct(regexp_extract_all(a || b, '[^[:ascii:]]')), '') AS wide,
           array_to_string([chr(n::INT) FOR n IN range(1, 32)], '') AS narrow
    FROM (SELECT place, count(DISTINCT record_id) AS records FROM place_mentions GROUP BY place)
    JOIN institutions ON abs(length(place) - length(institution_name)) <= 2
    WHERE place NOT IN (SELECT institution_name FROM institutions)
)
SELECT place, institution_id,
       levenshtein(translate(a, coalesce(wide, ''), narrow),
                   translate(b, coalesce(wide, ''), narrow))::INT AS distance,
       records
FROM pairs
WHERE distance <= 2
