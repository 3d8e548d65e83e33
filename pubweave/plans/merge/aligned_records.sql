-- Every record of both sources under common names, with the verdict of its type rule.
WITH stacked AS (
    SELECT *, 'WoS' AS database, 0 AS source_rank,
           document_type <> 'Book Review'
               AND regexp_matches(upper(document_type), 'ARTICLE|REVIEW') AS admitted
    FROM wos_records
    UNION ALL BY NAME
    SELECT record_id, export_id, exported_at, doi, title AS article_title, source_title, publisher,
           pub_year AS publication_year, open_access, publication_type AS document_type,
           authors AS author_full_names, corresponding_authors AS reprint_addresses,
           authors_affiliations AS addresses, dimensions_url, 'Dimensions' AS database,
           1 AS source_rank, contains(upper(publication_type), 'ARTICLE') AS admitted
    FROM dim_records
)
SELECT * REPLACE (lower(doi) AS doi, coalesce(admitted, false) AS admitted),
       -- DuckDB's lower() lacks Unicode's rules for the dotted capital I and the final sigma.
       lower(regexp_replace(replace(article_title, chr(304), 'i' || chr(775)),
                            '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS title_lower,
       regexp_replace(title_lower, '[-_\x{2010}]', '', 'g') AS title_cleaned,
       nullif(lower(regexp_extract(stacked.doi, '10\.[0-9]{4,9}/[!-~]+')), '') AS bare_doi,
       coalesce(nullif(trim(upper(replace(publisher, 'ß', 'ss')), ' '), ''), 'UNKNOWN')
           AS publisher_key,
       replace(trim(upper(replace(source_title, 'ß', 'ss')), ' '), '&', 'AND') AS journal_key,
       coalesce(regexp_matches(title_cleaned,
           'editorial|retract|erratum|letter|reply|editors'' notes|front cover|cover feature'
           || '|cover photo|cover picture|isbn'), false)::INT AS suspicious
FROM stacked
