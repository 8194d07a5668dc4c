SELECT date_key,
       regexp_replace(
           regexp_extract(lower(regexp_replace(referrer_url, '^\s+|\s+$', '', 'g')),
                          '^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]*)', 1),
           '\.+$', '') AS referrer_host,
       count(*) AS view_count
FROM stored_fact_event
WHERE referrer_url IS NOT NULL AND referrer_url <> ''
GROUP BY ALL
