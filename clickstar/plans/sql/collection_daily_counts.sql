SELECT date_key, collection, count(*) AS events FROM stored_fact_event GROUP BY date_key, collection
