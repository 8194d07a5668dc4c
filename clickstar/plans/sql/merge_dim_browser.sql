SELECT browser_key, browser_family, browser_version FROM stored_dim_browser
UNION ALL
SELECT n.browser_key, n.pair[1], n.pair[2] FROM new_dim_browser n
WHERE NOT EXISTS (SELECT 1 FROM stored_dim_browser s WHERE s.browser_key IS NOT DISTINCT FROM n.browser_key)
