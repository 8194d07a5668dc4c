SELECT os_key, os_family, os_version FROM stored_dim_os
UNION ALL
SELECT n.os_key, n.pair[1], n.pair[2] FROM new_dim_os n
WHERE NOT EXISTS (SELECT 1 FROM stored_dim_os s WHERE s.os_key IS NOT DISTINCT FROM n.os_key)
