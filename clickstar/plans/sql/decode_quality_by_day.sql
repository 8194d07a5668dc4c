WITH received AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS broker_date,
           count(*) AS records,
           count(*) FILTER (WHERE accepted) AS accepted,
           count(*) FILTER (WHERE NOT accepted) AS rejected
    FROM screened GROUP BY 1
),
unusable AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS broker_date,
           count(*) FILTER (WHERE date_key IS NULL) AS bad_local_time,
           count(*) FILTER (WHERE time_stamp IS NULL) AS bad_time_stamp
    FROM timed GROUP BY 1
)
SELECT r.broker_date, r.records, r.accepted, r.rejected,
       coalesce(u.bad_local_time, 0) AS bad_local_time, coalesce(u.bad_time_stamp, 0) AS bad_time_stamp
FROM received r LEFT JOIN unusable u ON u.broker_date = r.broker_date
