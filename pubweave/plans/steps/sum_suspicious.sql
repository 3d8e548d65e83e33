-- uses: merge_report
SELECT suspicious FROM merge_report
