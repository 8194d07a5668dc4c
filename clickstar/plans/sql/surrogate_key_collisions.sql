WITH pairs AS (
    SELECT 'browser' AS dimension, browser_family AS family, browser_version AS version FROM stored_dim_browser
    UNION SELECT 'browser', browser_family, browser_version FROM enriched
    UNION SELECT 'os', os_family, os_version FROM stored_dim_os
    UNION SELECT 'os', os_family, os_version FROM enriched
)
SELECT dimension, sha256(family || version) AS dim_key, count(*) AS pairs
FROM pairs WHERE family IS NOT NULL AND version IS NOT NULL
GROUP BY dimension, sha256(family || version) HAVING count(*) >= 2
