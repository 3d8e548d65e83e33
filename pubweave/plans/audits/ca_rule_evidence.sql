-- uses: prepare_wos
WITH rules(evidence, needle) AS (
    VALUES ('email', '@tarvenna.example'), ('email', '@osklab.example'),
           ('reprint', 'Tarvenna State Univ'), ('reprint', 'Oskmere, TV')
), found AS (
    SELECT evidence, needle, count(*) OVER (PARTITION BY record_id) AS rules_hit
    FROM rules JOIN prepare_wos
      ON contains(upper(if(evidence = 'email', email_addresses, reprint_addresses)), upper(needle))
)
SELECT evidence, needle, count(rules_hit) AS hits, count(*) FILTER (rules_hit = 1) AS sole_hits
FROM rules LEFT JOIN found USING (evidence, needle)
GROUP BY ALL
