SELECT f.store_id, count(*) AS view_count
FROM stored_fact_event f JOIN dim_tld_lookup d ON d.tld = f.tld
WHERE d.country_name = 'Viet Nam'
GROUP BY f.store_id
