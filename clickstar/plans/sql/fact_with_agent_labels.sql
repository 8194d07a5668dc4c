SELECT f.*, b.browser_family, b.browser_version, o.os_family, o.os_version
FROM stored_fact_event f
LEFT JOIN dim_browser_lookup b ON b.browser_key = f.browser_key
LEFT JOIN dim_os_lookup o ON o.os_key = f.os_key
