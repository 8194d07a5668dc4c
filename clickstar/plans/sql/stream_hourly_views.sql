SELECT date_key, hour_of_day::INTEGER AS hour_of_day, product_id, count(*) AS view_count
FROM timed WHERE product_id IS NOT NULL
GROUP BY date_key, hour_of_day, product_id
