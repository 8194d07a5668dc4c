SELECT date_key, count(*) AS events,
       count(*) FILTER (WHERE date_key IS NOT NULL
                        AND CAST(timezone('UTC', "timestamp") AS DATE) - date_key >= 2) AS late_events
FROM timed GROUP BY date_key
