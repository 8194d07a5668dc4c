SELECT s.tld, s.country_name AS stored_country, c.country_name AS catalog_country
FROM stored_dim_tld s JOIN tld_catalog c ON c.tld = s.tld
WHERE s.country_name IS DISTINCT FROM c.country_name
