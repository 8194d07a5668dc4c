WITH b AS (
    SELECT browser_key AS dim_key,
           min((browser_family IS NOT NULL, browser_family, browser_version IS NOT NULL, browser_version)) AS pick
    FROM stored_dim_browser GROUP BY browser_key
),
o AS (
    SELECT os_key AS dim_key, min((os_family IS NOT NULL, os_family, os_version IS NOT NULL, os_version)) AS pick
    FROM stored_dim_os GROUP BY os_key
)
SELECT 'browser' AS dimension, dim_key, pick[2] AS label, pick[4] AS version FROM b
UNION ALL
SELECT 'os', dim_key, pick[2], pick[4] FROM o
