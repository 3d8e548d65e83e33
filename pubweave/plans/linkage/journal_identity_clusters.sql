WITH RECURSIVE carried AS (
    SELECT record_id, publication_year, source_title,
           replace(replace(upper(written), '-', ''), ' ', '') AS number
    FROM (SELECT *, unnest([issn, eissn]) AS written FROM wos_records)
    WHERE regexp_full_match(number, '[0-9]{7}[0-9X]')
), links AS (
    SELECT DISTINCT a.number, b.number AS other FROM carried a JOIN carried b USING (record_id)
), reached(serial_number, number) AS (
    SELECT number, number FROM links
    UNION
    SELECT serial_number, other FROM reached JOIN links USING (number)
)
SELECT serial_number, min(number) AS journal_number, count(DISTINCT record_id) AS records,
       any_value(source_title ORDER BY publication_year DESC NULLS LAST, record_id DESC)
           AS latest_title
FROM reached JOIN carried USING (number)
GROUP BY serial_number
