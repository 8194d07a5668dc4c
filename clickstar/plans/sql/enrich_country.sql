SELECT "partition", "offset", tld, country_name FROM enriched
