SELECT 'browser' AS dimension, f.browser_key AS dim_key, count(*) AS facts FROM stored_fact_event f
WHERE f.browser_key IS NOT NULL AND f.browser_key NOT IN (SELECT browser_key FROM stored_dim_browser WHERE browser_key IS NOT NULL)
GROUP BY f.browser_key
UNION ALL
SELECT 'os', f.os_key, count(*) FROM stored_fact_event f
WHERE f.os_key IS NOT NULL AND f.os_key NOT IN (SELECT os_key FROM stored_dim_os WHERE os_key IS NOT NULL)
GROUP BY f.os_key
UNION ALL
SELECT 'tld', f.tld, count(*) FROM stored_fact_event f
WHERE f.tld IS NOT NULL AND f.tld NOT IN (SELECT tld FROM stored_dim_tld WHERE tld IS NOT NULL)
GROUP BY f.tld
