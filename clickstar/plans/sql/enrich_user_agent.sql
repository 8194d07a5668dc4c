SELECT "partition", "offset", user_agent, browser_family, browser_version, os_family, os_version, browser_key, os_key
FROM enriched
