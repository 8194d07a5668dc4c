SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, devices
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY devices DESC, other_product_id) AS rank
    FROM (
        SELECT a.product_id, b.product_id AS other_product_id, count(DISTINCT device_id) AS devices
        FROM stored_fact_event AS a JOIN stored_fact_event AS b USING (device_id)
        WHERE a.product_id <> b.product_id
        GROUP BY a.product_id, b.product_id
    )
)
WHERE rank <= 10
