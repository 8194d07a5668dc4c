SELECT 'browser' AS dimension, n.browser_key AS dim_key, n.pair[1] AS label, n.pair[2] AS version FROM new_dim_browser n
WHERE NOT EXISTS (SELECT 1 FROM stored_dim_browser s WHERE s.browser_key IS NOT DISTINCT FROM n.browser_key)
UNION ALL
SELECT 'os', n.os_key, n.pair[1], n.pair[2] FROM new_dim_os n
WHERE NOT EXISTS (SELECT 1 FROM stored_dim_os s WHERE s.os_key IS NOT DISTINCT FROM n.os_key)
UNION ALL
SELECT 'tld', n.tld, n.country_name, NULL FROM new_dim_tld n
WHERE NOT EXISTS (SELECT 1 FROM stored_dim_tld s WHERE s.tld IS NOT DISTINCT FROM n.tld)
