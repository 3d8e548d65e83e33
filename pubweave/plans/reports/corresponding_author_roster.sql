-- uses: prepare_wos
WITH pieces AS (
    SELECT *, strpos(piece, '(corresponding author)') AS marker
    FROM (SELECT *, unnest(string_split(reprint_addresses, '.;')) AS piece FROM prepare_wos)
), named AS (
    SELECT *, unnest(string_split(piece[:marker - 1], ';')) AS written
    FROM pieces
    WHERE marker > 0 AND regexp_matches(upper(piece[marker:]), 'TARVENNA STATE UNIV|OSKMERE, TV')
)
SELECT upper(trim(written, ' ')) AS author_name, count(DISTINCT record_id) AS papers,
       count(DISTINCT publisher) AS publishers,
       min(publication_year) AS first_year, max(publication_year) AS last_year
FROM named
WHERE author_name <> ''
GROUP BY author_name
