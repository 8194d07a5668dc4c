WITH used AS (
    SELECT device_id, product_id, collection,
           CASE WHEN time_stamp >= 100000000000 THEN time_stamp // 1000 ELSE time_stamp END AS moment
    FROM stored_fact_event WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL
),
gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY device_id ORDER BY moment) AS gap FROM used
),
numbered AS (
    SELECT *, sum(CASE WHEN gap > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY device_id ORDER BY moment) AS visit FROM gaps
)
SELECT device_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS events,
       count(DISTINCT product_id) AS products, coalesce(bool_or(collection = 'checkout_success'), false) AS purchased
FROM numbered GROUP BY device_id, visit
