WITH fresh AS (
    SELECT 'browser' AS dimension FROM new_dim_browser n
    WHERE NOT EXISTS (SELECT 1 FROM stored_dim_browser s WHERE s.browser_key IS NOT DISTINCT FROM n.browser_key)
    UNION ALL
    SELECT 'os' FROM new_dim_os n
    WHERE NOT EXISTS (SELECT 1 FROM stored_dim_os s WHERE s.os_key IS NOT DISTINCT FROM n.os_key)
    UNION ALL
    SELECT 'tld' FROM new_dim_tld n
    WHERE NOT EXISTS (SELECT 1 FROM stored_dim_tld s WHERE s.tld IS NOT DISTINCT FROM n.tld)
),
names(dimension) AS (VALUES ('browser'), ('os'), ('tld'))
SELECT n.dimension, count(f.dimension) AS new_rows
FROM names n LEFT JOIN fresh f ON f.dimension = n.dimension
GROUP BY n.dimension
