WITH counted AS (
    SELECT date_key, product_id, count(*) AS view_count FROM timed
    WHERE date_key IS NOT NULL AND product_id IS NOT NULL GROUP BY date_key, product_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY date_key ORDER BY view_count DESC, product_id) AS INTEGER) AS "rank"
    FROM counted
)
SELECT date_key, "rank", product_id, view_count FROM ranked WHERE "rank" <= 10
