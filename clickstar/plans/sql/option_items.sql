WITH parsed AS (
    SELECT id, date_key, CASE WHEN json_valid(option) THEN option END AS j FROM stored_fact_event
),
as_list AS (
    SELECT id, date_key,
           CASE json_type(j::JSON) WHEN 'ARRAY' THEN j::JSON WHEN 'OBJECT' THEN ('[' || j || ']')::JSON END AS items
    FROM parsed WHERE j IS NOT NULL
),
elements AS (
    SELECT l.id, l.date_key, e.key::INTEGER AS pos, e.value AS item
    FROM as_list l, json_each(l.items) e
    WHERE l.items IS NOT NULL
)
SELECT id, date_key, pos,
       CASE json_type(item, '$.option_id') WHEN 'VARCHAR' THEN json_extract_string(item, '$.option_id') WHEN 'NULL' THEN NULL ELSE json_extract(item, '$.option_id')::VARCHAR END AS option_id,
       CASE json_type(item, '$.option_label') WHEN 'VARCHAR' THEN json_extract_string(item, '$.option_label') WHEN 'NULL' THEN NULL ELSE json_extract(item, '$.option_label')::VARCHAR END AS option_label
FROM elements WHERE json_type(item) = 'OBJECT'
