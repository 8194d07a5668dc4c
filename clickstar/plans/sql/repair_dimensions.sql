SELECT 'browser' AS dimension, browser_key AS dim_key, min(browser_family) AS label, min(browser_version) AS version
FROM stored_dim_browser GROUP BY browser_key
UNION ALL
SELECT 'os', os_key, min(os_family), min(os_version) FROM stored_dim_os GROUP BY os_key
UNION ALL
SELECT 'tld', tld, CASE WHEN c.tld IS NULL THEN d.country_name ELSE c.country_name END, NULL
FROM (SELECT DISTINCT tld FROM (SELECT tld FROM stored_dim_tld UNION ALL SELECT tld FROM stored_fact_event) WHERE tld IS NOT NULL)
LEFT JOIN stored_dim_tld AS d USING (tld)
LEFT JOIN tld_catalog AS c USING (tld)
