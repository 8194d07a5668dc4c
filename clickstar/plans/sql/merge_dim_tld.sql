SELECT tld, country_name FROM stored_dim_tld
UNION ALL
SELECT n.tld, n.country_name FROM new_dim_tld n
WHERE NOT EXISTS (SELECT 1 FROM stored_dim_tld s WHERE s.tld IS NOT DISTINCT FROM n.tld)
