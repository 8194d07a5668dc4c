SELECT f.date_key, d.country_name, count(*) AS view_count
FROM stored_fact_event f LEFT JOIN dim_tld_lookup d ON d.tld = f.tld
GROUP BY f.date_key, d.country_name
