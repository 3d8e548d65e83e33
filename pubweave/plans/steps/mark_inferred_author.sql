-- uses: new_dimensions_records
SELECT record_id, doi, institution_ca FROM new_dimensions_records
