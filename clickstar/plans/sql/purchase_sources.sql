WITH hosts AS (
    SELECT row_number() OVER () AS n, device_id, collection,
        CASE WHEN time_stamp >= 100000000000 THEN time_stamp // 1000 ELSE time_stamp END AS moment,
        regexp_replace(regexp_extract(lower(regexp_replace(referrer_url, '^\s+|\s+$', '', 'g')),
            '^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]*)', 1), '\.+$', '') AS referrer,
        regexp_replace(regexp_extract(lower(regexp_replace(current_url, '^\s+|\s+$', '', 'g')),
            '^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]*)', 1), '\.+$', '') AS page
    FROM stored_fact_event
),
arrivals AS (
    SELECT * FROM hosts WHERE referrer <> '' AND referrer IS DISTINCT FROM page AND referrer IS NOT NULL
),
credited AS (
    SELECT p.n, (SELECT arg_min(a.referrer, (-a.moment, a.referrer)) FROM arrivals a
                 WHERE a.device_id = p.device_id AND a.moment <= p.moment) AS source_host
    FROM hosts p WHERE p.collection = 'checkout_success'
)
SELECT source_host, count(*) AS purchases FROM credited GROUP BY source_host
