SELECT 'browser' AS dimension, browser_key AS dim_key, browser_family AS label, browser_version AS version
FROM stored_dim_browser
WHERE browser_key IS NOT NULL AND (browser_family IS NULL OR browser_version IS NULL OR browser_key <> sha256(browser_family || browser_version))
UNION ALL
SELECT 'os', os_key, os_family, os_version FROM stored_dim_os
WHERE os_key IS NOT NULL AND (os_family IS NULL OR os_version IS NULL OR os_key <> sha256(os_family || os_version))
