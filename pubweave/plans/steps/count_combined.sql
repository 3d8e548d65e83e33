-- uses: merge_report
SELECT combined FROM merge_report
