SELECT f.date_key, d.country_name, count(DISTINCT f.device_id) AS devices, count(*) AS events
FROM stored_fact_event f LEFT JOIN dim_tld_lookup d ON d.tld = f.tld
GROUP BY f.date_key, d.country_name
