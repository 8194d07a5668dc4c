SELECT browser_key, pair[1] AS browser_family, pair[2] AS browser_version FROM new_dim_browser
