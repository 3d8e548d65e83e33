-- uses: project_wos, project_dimensions
-- An extra all-null row, subtracted below, gives an empty table its columns too.
WITH cells AS (
    SELECT 'WoS' AS database, *
    FROM (SELECT COLUMNS(* EXCLUDE record_id)::VARCHAR FROM project_wos
          UNION ALL BY NAME SELECT NULL::VARCHAR AS doi)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'Dimensions', *
    FROM (SELECT COLUMNS(* EXCLUDE record_id)::VARCHAR FROM project_dimensions
          UNION ALL BY NAME SELECT NULL::VARCHAR AS doi)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT database, column_name, count(*) - 1 AS records, records - count(filled) AS missing,
       count(DISTINCT filled) AS distinct_values, max(length(filled))::INT AS max_length
FROM (SELECT *, CASE WHEN trim(cell, ' ') <> '' THEN cell END AS filled FROM cells)
GROUP BY database, column_name
