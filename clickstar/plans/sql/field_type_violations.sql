WITH acc AS (SELECT obj FROM screened WHERE accepted),
names(field) AS (VALUES ('id'), ('api_version'), ('collection'), ('current_url'), ('device_id'), ('email'), ('ip'),
                        ('local_time'), ('option'), ('product_id'), ('referrer_url'), ('store_id'), ('time_stamp'), ('user_agent'))
SELECT n.field,
       count(a.obj) FILTER (WHERE json_type(a.obj, '$.' || n.field) IS NOT NULL
                             AND json_type(a.obj, '$.' || n.field) <> 'NULL'
                             AND json_type(a.obj, '$.' || n.field) NOT IN
                                 (CASE WHEN n.field = 'time_stamp' THEN 'BIGINT' ELSE 'VARCHAR' END,
                                  CASE WHEN n.field = 'time_stamp' THEN 'UBIGINT' ELSE 'VARCHAR' END)) AS violations
FROM names n LEFT JOIN acc a ON TRUE
GROUP BY n.field
