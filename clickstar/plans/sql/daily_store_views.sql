SELECT date_key, store_id, count(*) AS view_count FROM stored_fact_event GROUP BY date_key, store_id
