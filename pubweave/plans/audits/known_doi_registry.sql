-- uses: prepare_wos
SELECT doi, count(*) AS wos_rows, min(record_id) AS first_record_id,
       (SELECT count(*) FROM dim_records d WHERE lower(d.doi) = w.doi) AS dim_rows
FROM prepare_wos w
WHERE doi IS NOT NULL
GROUP BY doi
