-- uses: merge_report
SELECT unresolved FROM merge_report
