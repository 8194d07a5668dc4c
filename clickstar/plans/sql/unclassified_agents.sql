SELECT user_agent, count(*) AS events, any_value(browser_family) AS browser_family, any_value(os_family) AS os_family
FROM enriched
WHERE user_agent IS NOT NULL AND (browser_family = 'Other' OR os_family = 'Other')
GROUP BY user_agent
