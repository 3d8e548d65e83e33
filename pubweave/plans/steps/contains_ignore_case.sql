SELECT record_id,
       (document_type ILIKE '%article%' OR document_type ILIKE '%review%') IS TRUE AS research_type,
       (email_addresses ILIKE '%@tarvenna.example%'
        OR email_addresses ILIKE '%@osklab.example%') IS TRUE AS local_email,
       (reprint_addresses ILIKE '%Tarvenna State Univ%'
        OR reprint_addresses ILIKE '%Oskmere, TV%') IS TRUE AS local_reprint
FROM wos_records
