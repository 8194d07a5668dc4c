SELECT tld, country_name FROM new_dim_tld
