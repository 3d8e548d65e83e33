-- uses: listed_records
WITH blocks AS (
    SELECT record_id, publisher_key, institution_ca,
           unnest(regexp_extract_all(addresses, '\[([^\[\]]*)\]([^\[]*)', 1)) AS names,
           unnest(regexp_extract_all(addresses, '\[([^\[\]]*)\]([^\[]*)', 2)) AS address
    FROM listed_records
    WHERE database = 'WoS'
), seats AS (
    SELECT *, trim(upper(replace(unnest(string_split(names, ';')), 'ß', 'ss')), ' ') AS name,
           coalesce(nullif(trim(upper(regexp_extract(address, '^[^,]*,([^,]*),', 1)), ' '), ''),
                    'UNKNOWN') AS department
    FROM blocks
    WHERE address ILIKE '%Tarvenna State Univ%'
), shares AS (
    SELECT *, 1 / count(DISTINCT department) OVER (PARTITION BY record_id)
                / count(*) OVER (PARTITION BY record_id, department) AS share
    FROM seats
)
SELECT department, publisher_key, count(DISTINCT record_id) AS papers,
       count(DISTINCT record_id) FILTER (institution_ca) AS local_ca_papers,
       count(DISTINCT nullif(name, '')) AS authors, sum(share) AS fractional_papers
FROM shares
GROUP BY ALL
