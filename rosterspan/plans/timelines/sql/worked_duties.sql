-- uses: worked_legs
WITH recorded AS (
    SELECT
        person_id, trip_id, duty_seq, bid_period, count(*) AS legs,
        date_trunc('second', sched_report_utc) AS begin_utc,
        date_trunc('second', actual_release_utc) + INTERVAL 1 MINUTE AS released
    FROM worked_legs
    GROUP BY ALL
)
SELECT
    * EXCLUDE (released),
    if(begin_utc > released, released + INTERVAL 1 DAY, released) AS end_utc,
    date_sub('second', begin_utc, end_utc) AS seconds,
    (begin_utc > released)::INTEGER AS repaired
FROM recorded
WHERE begin_utc < end_utc
