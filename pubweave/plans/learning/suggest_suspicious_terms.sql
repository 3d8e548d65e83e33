-- uses: aligned_records
WITH verdicts AS (
    SELECT dim_record_id AS record_id, is_article
    FROM title_reviews
    WHERE is_article IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dim_record_id ORDER BY reviewed_at DESC, review_id DESC) = 1
), uses AS (
    SELECT unnest(list_distinct(regexp_extract_all(title_lower, '[\pL0-9]+'))) AS word, is_article
    FROM aligned_records JOIN verdicts USING (record_id)
    WHERE database = 'Dimensions' AND suspicious = 0
)
SELECT word, count(*) AS reviewed, count(*) FILTER (NOT is_article) AS non_articles,
       non_articles / reviewed AS non_article_share
FROM uses
GROUP BY word
HAVING non_articles >= 3 AND non_article_share >= 0.8
