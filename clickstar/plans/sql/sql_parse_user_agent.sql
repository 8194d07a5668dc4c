SELECT user_agent,
       {'browser_family': any_value(browser_family), 'browser_version': any_value(browser_version),
        'os_family': any_value(os_family), 'os_version': any_value(os_version),
        'browser_key': any_value(browser_key), 'os_key': any_value(os_key)} AS info
FROM enriched GROUP BY user_agent
