WITH used AS (
    SELECT f.device_id, d.country_name, f.collection, f.date_key,
           CASE WHEN time_stamp >= 100000000000 THEN time_stamp // 1000 ELSE time_stamp END AS moment
    FROM stored_fact_event f LEFT JOIN dim_tld_lookup d ON d.tld = f.tld
    WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL
),
first_views AS (
    SELECT device_id, country_name, min(moment) AS viewed_at
    FROM used WHERE collection = 'view_product_detail' GROUP BY ALL
),
viewers AS (
    SELECT v.*, (SELECT min(u.date_key) FROM used u
                 WHERE u.device_id = v.device_id AND u.country_name IS NOT DISTINCT FROM v.country_name
                   AND u.collection = 'view_product_detail' AND u.moment = v.viewed_at) AS first_day
    FROM first_views v
),
carts AS (
    SELECT v.*, (SELECT min(u.moment) FROM used u
                 WHERE u.device_id = v.device_id AND u.country_name IS NOT DISTINCT FROM v.country_name
                   AND u.collection = 'add_to_cart_action' AND u.moment >= v.viewed_at) AS carted_at
    FROM viewers v
),
checkouts AS (
    SELECT v.*, (SELECT min(u.moment) FROM used u
                 WHERE u.device_id = v.device_id AND u.country_name IS NOT DISTINCT FROM v.country_name
                   AND u.collection = 'checkout' AND u.moment >= v.carted_at) AS checked_out_at
    FROM carts v
),
purchases AS (
    SELECT v.*, (SELECT min(u.moment) FROM used u
                 WHERE u.device_id = v.device_id AND u.country_name IS NOT DISTINCT FROM v.country_name
                   AND u.collection = 'checkout_success' AND u.moment >= v.checked_out_at) AS purchased_at
    FROM checkouts v
)
SELECT first_day, country_name, count(*) AS viewed, count(carted_at) AS carted,
       count(checked_out_at) AS checked_out, count(purchased_at) AS purchased
FROM purchases GROUP BY first_day, country_name
