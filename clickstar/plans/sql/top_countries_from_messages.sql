SELECT country_name, count(*) AS view_count FROM enriched
WHERE date_key = DATE '2025-03-15' AND country_name IS NOT NULL
GROUP BY country_name ORDER BY view_count DESC, country_name LIMIT 10
