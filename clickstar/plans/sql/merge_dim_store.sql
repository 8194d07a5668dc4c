WITH stored AS (SELECT store_id, tld, min(date_key) AS first_day FROM stored_fact_event GROUP BY store_id, tld)
SELECT * FROM stored
UNION ALL
SELECT store_id, tld, min(date_key) FROM new_fact n
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.store_id IS NOT DISTINCT FROM n.store_id AND s.tld IS NOT DISTINCT FROM n.tld)
GROUP BY store_id, tld
