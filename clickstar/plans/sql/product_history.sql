SELECT * FROM stored_fact_event WHERE product_id = '90736'
