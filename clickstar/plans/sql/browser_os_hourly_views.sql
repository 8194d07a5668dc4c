SELECT f.date_key, h.hour_of_day::INTEGER AS hour_of_day, b.browser_family, o.os_family, count(*) AS view_count
FROM stored_fact_event f
LEFT JOIN dim_browser_lookup b ON b.browser_key = f.browser_key
LEFT JOIN dim_os_lookup o ON o.os_key = f.os_key,
LATERAL (
    SELECT CASE
        WHEN regexp_extract(f.local_time, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.\d+)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\s*$', 1) = '' THEN NULL
        WHEN regexp_extract(f.local_time, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.\d+)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\s*$', 2) = '' THEN 0
        WHEN regexp_extract(f.local_time, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.\d+)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\s*$', 2)::INT <= 23
        THEN regexp_extract(f.local_time, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.\d+)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\s*$', 2)::INT
    END AS hour_of_day
) h
WHERE f.date_key = DATE '2025-02-14'
GROUP BY ALL
