-- uses: merge_report
SELECT inferred FROM merge_report
