WITH fresh AS (SELECT date_key, count(*) AS new_facts FROM new_fact GROUP BY date_key),
stored AS (SELECT date_key, count(*) AS stored_facts FROM stored_fact_event GROUP BY date_key)
SELECT f.date_key, f.new_facts, coalesce(s.stored_facts, 0) AS stored_facts
FROM fresh f LEFT JOIN stored s ON s.date_key IS NOT DISTINCT FROM f.date_key
