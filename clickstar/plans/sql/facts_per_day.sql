SELECT date_key, count(*) AS facts, count(DISTINCT id) AS distinct_ids FROM stored_fact_event GROUP BY date_key
