SELECT "partition", "offset", current_url, tld FROM enriched
