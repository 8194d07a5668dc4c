SELECT "partition", "offset", user_agent, os_family, os_version FROM enriched
