SELECT os_key, pair[1] AS os_family, pair[2] AS os_version FROM new_dim_os
