SELECT 'browser' AS dimension, browser_key AS dim_key, count(*) AS "rows" FROM stored_dim_browser GROUP BY browser_key HAVING count(*) >= 2
UNION ALL
SELECT 'os', os_key, count(*) FROM stored_dim_os GROUP BY os_key HAVING count(*) >= 2
UNION ALL
SELECT 'tld', tld, count(*) FROM stored_dim_tld GROUP BY tld HAVING count(*) >= 2
