SELECT * FROM stored_fact_event WHERE date_key = DATE '2025-02-14'
