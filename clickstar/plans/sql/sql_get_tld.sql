SELECT current_url, {'tld': any_value(tld), 'country_name': any_value(country_name)} AS info
FROM enriched GROUP BY current_url
