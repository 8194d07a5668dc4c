-- Broker records with their UTF-8 text.
records AS (
    SELECT "topic", "partition", "offset", "timestamp",
           CASE WHEN "value" IS NULL THEN NULL ELSE decode("value") END AS raw_text
    FROM event_log
),
valid_json AS (
    SELECT *, CASE WHEN json_valid(raw_text) THEN raw_text END AS jtext
    FROM records
),
objects AS (
    SELECT *, CASE WHEN json_type(jtext) = 'OBJECT' THEN jtext::JSON END AS obj
    FROM valid_json
),
-- A text field keeps a JSON string's text, or the compact JSON of any other value.
fields AS (
    SELECT "topic", "partition", "offset", "timestamp", raw_text, obj,
        CASE json_type(obj, '$.id') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.id') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.id')::VARCHAR END AS id,
        CASE json_type(obj, '$.api_version') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.api_version') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.api_version')::VARCHAR END AS api_version,
        CASE json_type(obj, '$.collection') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.collection') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.collection')::VARCHAR END AS collection,
        CASE json_type(obj, '$.current_url') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.current_url') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.current_url')::VARCHAR END AS current_url,
        CASE json_type(obj, '$.device_id') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.device_id') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.device_id')::VARCHAR END AS device_id,
        CASE json_type(obj, '$.email') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.email') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.email')::VARCHAR END AS email,
        CASE json_type(obj, '$.ip') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.ip') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.ip')::VARCHAR END AS ip,
        CASE json_type(obj, '$.local_time') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.local_time') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.local_time')::VARCHAR END AS local_time,
        CASE json_type(obj, '$.option') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.option') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.option')::VARCHAR END AS option,
        CASE json_type(obj, '$.product_id') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.product_id') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.product_id')::VARCHAR END AS product_id,
        CASE json_type(obj, '$.referrer_url') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.referrer_url') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.referrer_url')::VARCHAR END AS referrer_url,
        CASE json_type(obj, '$.store_id') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.store_id') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.store_id')::VARCHAR END AS store_id,
        CASE WHEN json_type(obj, '$.time_stamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$.time_stamp')::VARCHAR AS BIGINT) END AS time_stamp,
        CASE json_type(obj, '$.user_agent') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.user_agent') WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.user_agent')::VARCHAR END AS user_agent
    FROM objects
),
screened AS (
    SELECT *,
        (obj IS NOT NULL AND (id IS NOT NULL OR api_version IS NOT NULL OR collection IS NOT NULL
            OR current_url IS NOT NULL OR device_id IS NOT NULL OR email IS NOT NULL OR ip IS NOT NULL
            OR local_time IS NOT NULL OR option IS NOT NULL OR product_id IS NOT NULL
            OR referrer_url IS NOT NULL OR store_id IS NOT NULL OR time_stamp IS NOT NULL
            OR user_agent IS NOT NULL)) AS accepted
    FROM fields
),
decoded AS (
    SELECT "partition", "offset", "timestamp", id, api_version, collection, current_url, device_id, email, ip,
           local_time, option, product_id, referrer_url, store_id, time_stamp, user_agent
    FROM screened WHERE accepted
),
-- Local day: yyyy[-m[m][-d[d]]] then optionally ' ' or 'T' and anything.
day_parts AS (
    SELECT *,
        regexp_extract(local_time, '(?s)^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?\s*$', 1) AS y_txt,
        regexp_extract(local_time, '(?s)^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?\s*$', 2) AS m_txt,
        regexp_extract(local_time, '(?s)^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?\s*$', 3) AS d_txt
    FROM decoded
),
dated AS (
    SELECT * EXCLUDE (y_txt, m_txt, d_txt),
        CASE WHEN y_txt <> '' THEN TRY_CAST(
            y_txt || '-' || lpad(CASE WHEN m_txt = '' THEN '1' ELSE m_txt END, 2, '0') || '-'
                  || lpad(CASE WHEN d_txt = '' THEN '1' ELSE d_txt END, 2, '0') AS DATE) END AS date_key
    FROM day_parts
),
-- Wall-clock hour: 'yyyy-MM-dd H[H]:mm:ss' (' ' or 'T'), optional zone; bare date is hour 0.
time_parts AS (
    SELECT *,
        regexp_extract(local_time, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.\d+)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\s*$', 1) AS t_date,
        regexp_extract(local_time, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.\d+)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\s*$', 2) AS t_h,
        regexp_extract(local_time, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.\d+)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\s*$', 3) AS t_m,
        regexp_extract(local_time, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.\d+)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\s*$', 4) AS t_s
    FROM dated
),
timed AS (
    SELECT * EXCLUDE (t_date, t_h, t_m, t_s),
        CASE
            WHEN t_date = '' THEN NULL
            WHEN TRY_CAST(split_part(t_date, '-', 1) || '-' || lpad(split_part(t_date, '-', 2), 2, '0') || '-'
                          || lpad(split_part(t_date, '-', 3), 2, '0') AS DATE) IS NULL THEN NULL
            WHEN t_h = '' THEN 0
            WHEN t_h::INT <= 23 AND t_m::INT <= 59 AND t_s::INT <= 59 THEN t_h::INT
        END AS hour_of_day
    FROM time_parts
),
-- Agent labels from the ordered rules: the lowest priority that matches wins.
agent_list AS (
    SELECT DISTINCT user_agent FROM decoded WHERE user_agent IS NOT NULL
),
rule_hits AS (
    SELECT a.user_agent, r.kind, r.priority, r.family,
        CASE WHEN r.version IS NOT NULL THEN r.version
             ELSE replace(regexp_extract(a.user_agent, r.pattern, 1), '_', '.') END AS version
    FROM agent_list a JOIN agent_rules r ON regexp_matches(a.user_agent, r.pattern)
),
first_hits AS (
    SELECT user_agent, kind, arg_min(family, priority) AS family, arg_min(version, priority) AS version
    FROM rule_hits GROUP BY user_agent, kind
),
agent_info AS (
    SELECT a.user_agent,
        coalesce(b.family, 'Other') AS browser_family, coalesce(b.version, '') AS browser_version,
        coalesce(o.family, 'Other') AS os_family, coalesce(o.version, '') AS os_version,
        sha256(coalesce(b.family, 'Other') || coalesce(b.version, '')) AS browser_key,
        sha256(coalesce(o.family, 'Other') || coalesce(o.version, '')) AS os_key
    FROM agent_list a
    LEFT JOIN first_hits b ON b.user_agent = a.user_agent AND b.kind = 'browser'
    LEFT JOIN first_hits o ON o.user_agent = a.user_agent AND o.kind = 'os'
),
-- Page host and its last label, checked against the catalog.
url_list AS (
    SELECT DISTINCT current_url FROM decoded WHERE current_url IS NOT NULL
),
url_host AS (
    SELECT current_url,
        regexp_replace(
            regexp_extract(lower(regexp_replace(current_url, '^\s+|\s+$', '', 'g')),
                           '^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]*)', 1),
            '\.+$', '') AS host
    FROM url_list
),
url_info AS (
    SELECT u.current_url, u.host,
        CASE WHEN c.tld IS NOT NULL THEN string_split(u.host, '.')[-1] ELSE '' END AS tld,
        c.country_name
    FROM url_host u LEFT JOIN tld_catalog c ON lower(c.tld) = string_split(u.host, '.')[-1]
),
enriched AS (
    SELECT t.*,
        ai.browser_family, ai.browser_version, ai.os_family, ai.os_version, ai.browser_key, ai.os_key,
        ui.host, ui.tld, ui.country_name
    FROM timed t
    LEFT JOIN agent_info ai ON ai.user_agent = t.user_agent
    LEFT JOIN url_info ui ON ui.current_url = t.current_url
),
new_fact AS (
    SELECT id, time_stamp, ip, device_id, api_version, store_id, local_time, current_url, referrer_url, email,
           collection, product_id, option, browser_key, os_key, tld, date_key
    FROM enriched
),
-- Dimensions built from the new messages.
new_dim_browser AS (
    SELECT browser_key, min((browser_family, browser_version)) AS pair
    FROM enriched GROUP BY browser_key
),
new_dim_os AS (
    SELECT os_key, min((os_family, os_version)) AS pair
    FROM enriched GROUP BY os_key
),
new_dim_tld AS (
    SELECT tld, min(country_name) AS country_name FROM enriched GROUP BY tld
),
-- Stored dimensions with one row per non-NULL key (rows with equal keys are copies).
dim_browser_lookup AS (
    SELECT browser_key, min(browser_family) AS browser_family, min(browser_version) AS browser_version
    FROM stored_dim_browser WHERE browser_key IS NOT NULL GROUP BY browser_key
),
dim_os_lookup AS (
    SELECT os_key, min(os_family) AS os_family, min(os_version) AS os_version
    FROM stored_dim_os WHERE os_key IS NOT NULL GROUP BY os_key
),
dim_tld_lookup AS (
    SELECT tld, min(country_name) AS country_name FROM stored_dim_tld WHERE tld IS NOT NULL GROUP BY tld
)
