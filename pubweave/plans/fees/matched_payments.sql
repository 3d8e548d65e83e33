-- uses: match_paid_articles
SELECT *, coalesce(nullif(trim(upper(currency), ' '), ''), 'UNKNOWN') AS currency_key,
       coalesce(nullif(trim(upper(replace(publisher, 'ß', 'ss')), ' '), ''), 'UNKNOWN')
           AS publisher_key
FROM (SELECT DISTINCT * FROM paid_articles) JOIN match_paid_articles USING (payment_id)
