-- uses: listed_records
SELECT publisher_key, journal_key,
       (row_number() OVER (PARTITION BY publisher_key ORDER BY count(*) DESC, journal_key))::INT
           AS journal_rank,
       count(*) AS papers, count(*) / sum(count(*)) OVER (PARTITION BY publisher_key) AS share
FROM listed_records
WHERE institution_ca AND journal_key <> ''
GROUP BY publisher_key, journal_key
QUALIFY journal_rank <= 10
