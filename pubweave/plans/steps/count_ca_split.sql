-- uses: merge_report
SELECT wos_matched, wos_unmatched FROM merge_report
