SELECT "topic", "partition", "offset", "key", "value", "timestamp" FROM event_log
