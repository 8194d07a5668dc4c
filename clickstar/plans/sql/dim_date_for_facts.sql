SELECT CAST(d AS DATE) AS date_key,
       strftime(d, '%Y-%m-%d') AS full_date,
       dayname(d) AS day_of_week,
       left(dayname(d), 3) AS day_of_week_short,
       strftime(d, '%Y-%m') AS year_month,
       strftime(d, '%m') AS month,
       strftime(d, '%Y') AS year,
       CAST(year(d) AS INTEGER) AS year_number,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS is_weekday_or_weekend
FROM (SELECT min(date_key) AS lo, max(date_key) AS hi FROM stored_fact_event) b,
     LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d)
WHERE b.lo IS NOT NULL
