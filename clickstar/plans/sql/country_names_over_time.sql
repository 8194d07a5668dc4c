SELECT f.date_key, f.tld,
    CASE WHEN c.tld IS NULL OR (d.tld IS NOT NULL AND f.date_key < DATE '2025-02-15') THEN d.country_name ELSE c.country_name END AS country_name,
    count(*) AS view_count
FROM stored_fact_event AS f
LEFT JOIN stored_dim_tld AS d ON d.tld = f.tld
LEFT JOIN tld_catalog AS c ON c.tld = f.tld
GROUP BY ALL
