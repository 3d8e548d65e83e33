SELECT * EXCLUDE (export_id, exported_at, times_cited) FROM dim_records
