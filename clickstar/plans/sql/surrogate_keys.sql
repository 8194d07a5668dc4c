SELECT DISTINCT 'browser' AS kind, browser_family AS family, browser_version AS version, browser_key AS surrogate_key
FROM enriched
UNION
SELECT DISTINCT 'os', os_family, os_version, os_key FROM enriched
