SELECT host, any_value(tld) AS tld, any_value(country_name) AS country_name, count(*) AS events
FROM enriched GROUP BY host
