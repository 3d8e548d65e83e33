-- uses: merge_publications
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM (SELECT * EXCLUDE record_id FROM merge_publications)
