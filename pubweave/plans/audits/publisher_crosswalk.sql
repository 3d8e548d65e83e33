-- uses: first_of_doi
WITH pairs AS (
    SELECT w.publisher AS wos_publisher, d.publisher AS dim_publisher, count(*) AS votes
    FROM first_of_doi w JOIN first_of_doi d USING (doi)
    WHERE w.database = 'WoS' AND d.database = 'Dimensions'
      AND w.publisher IS NOT NULL AND d.publisher IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(votes) OVER (PARTITION BY wos_publisher))::BIGINT AS shared_dois,
       votes / shared_dois AS agreement
FROM pairs
QUALIFY row_number() OVER (PARTITION BY wos_publisher ORDER BY votes DESC, dim_publisher) = 1
