-- uses: merge_report
SELECT known_dois FROM merge_report
