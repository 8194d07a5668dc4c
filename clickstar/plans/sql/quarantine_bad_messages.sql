SELECT "partition", "offset", "timestamp", raw_text FROM screened WHERE NOT accepted
