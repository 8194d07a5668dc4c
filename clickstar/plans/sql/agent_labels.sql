SELECT user_agent, count(*) AS events,
       any_value(browser_family) AS browser_family, any_value(browser_version) AS browser_version,
       any_value(os_family) AS os_family, any_value(os_version) AS os_version,
       any_value(browser_key) AS browser_key, any_value(os_key) AS os_key
FROM enriched GROUP BY user_agent
