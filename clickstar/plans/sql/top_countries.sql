SELECT d.country_name, count(*) AS view_count
FROM stored_fact_event f JOIN dim_tld_lookup d ON d.tld = f.tld
WHERE f.date_key = DATE '2025-02-14' AND d.country_name IS NOT NULL
GROUP BY d.country_name ORDER BY view_count DESC, d.country_name LIMIT 10
