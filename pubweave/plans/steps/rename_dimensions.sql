SELECT record_id, doi, title AS article_title, source_title, publisher,
       pub_year AS publication_year, open_access, publication_type AS document_type,
       authors AS author_full_names, corresponding_authors AS reprint_addresses,
       authors_affiliations AS addresses, dimensions_url
FROM dim_records
