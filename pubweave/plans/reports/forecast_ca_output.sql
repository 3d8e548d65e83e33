-- uses: listed_records
WITH yearly AS (
    SELECT publisher_key, unnest([2018, 2019, 2020, 2021]) AS year,
           unnest([count(*) FILTER (publication_year = 2018),
                   count(*) FILTER (publication_year = 2019),
                   count(*) FILTER (publication_year = 2020),
                   count(*) FILTER (publication_year = 2021)]) AS papers,
           count(*) FILTER (publication_year = 2022) AS actual
    FROM listed_records
    WHERE institution_ca
    GROUP BY publisher_key
)
SELECT publisher_key, sum(papers)::BIGINT AS history_papers,
       round(regr_slope(papers, year), 4) AS slope,
       round(greatest(regr_intercept(papers, year - 2022), 0), 4) AS forecast, actual
FROM yearly
GROUP BY publisher_key, actual
HAVING history_papers > 0
