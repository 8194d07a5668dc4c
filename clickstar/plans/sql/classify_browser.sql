SELECT "partition", "offset", user_agent, browser_family, browser_version FROM enriched
