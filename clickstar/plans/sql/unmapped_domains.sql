SELECT host, any_value(tld) AS tld, count(*) AS events
FROM enriched
WHERE tld = '' OR country_name IS NULL
GROUP BY host
