SELECT "partition", "offset", id, api_version, collection, current_url, device_id, email, ip, local_time,
       option, product_id, referrer_url, store_id, time_stamp, user_agent
FROM decoded
