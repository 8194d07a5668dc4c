SELECT f.*, d.country_name FROM stored_fact_event f LEFT JOIN dim_tld_lookup d ON d.tld = f.tld
