SELECT "partition", "offset", local_time, date_key FROM timed
