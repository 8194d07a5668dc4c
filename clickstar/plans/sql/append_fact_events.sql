SELECT * FROM stored_fact_event
UNION ALL
SELECT * FROM new_fact
