SELECT "partition", "offset", local_time, hour_of_day::INTEGER AS hour_of_day FROM timed
