-- uses: listed_records
WITH titles AS (
    SELECT *, regexp_extract_all(lower(article_title), '[\p{L}0-9]+') AS words,
           array_to_string(words, ' ') || ' ' AS spaced
    FROM listed_records
)
SELECT notice.database, notice.record_id, notice.article_title, notice.suspicious,
       left(notice.spaced, instr(notice.spaced, ' ' || paper.spaced) - 1) AS lead_in,
       paper.database AS paper_database, paper.record_id AS paper_record_id, paper.doi AS paper_doi
FROM titles AS notice JOIN titles AS paper ON contains(notice.spaced, ' ' || paper.spaced)
WHERE len(paper.words) >= 5
QUALIFY row_number() OVER (PARTITION BY notice.database, notice.record_id
                           ORDER BY len(paper.words) DESC, paper.source_rank, paper.record_id) = 1
