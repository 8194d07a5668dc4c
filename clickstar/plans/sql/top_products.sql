SELECT product_id, count(*) AS view_count FROM stored_fact_event
WHERE date_key = DATE '2025-02-14' AND product_id IS NOT NULL
GROUP BY product_id ORDER BY view_count DESC, product_id LIMIT 10
