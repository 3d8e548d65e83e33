-- uses: place_mentions
SELECT place, count(*) AS mentions, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM place_mentions
GROUP BY place
QUALIFY 500 * mentions >= total_mentions
