SELECT referrer_url, count(*) AS view_count FROM stored_fact_event
WHERE date_key = DATE '2025-02-14' AND referrer_url IS NOT NULL AND referrer_url <> ''
GROUP BY referrer_url ORDER BY view_count DESC, referrer_url LIMIT 5
