-- uses: merge_report
SELECT new_records FROM merge_report
