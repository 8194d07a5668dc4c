SELECT * FROM new_fact
