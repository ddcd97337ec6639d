-- uses: worked_duties, status_periods
SELECT
    d.person_id, trip_id, duty_seq, status_id, code, rest,
    if(status_id IS NULL, NULL, date_sub('second', greatest(d.begin_utc, s.begin_utc), least(d.end_utc, s.end_utc)))
        AS overlap_seconds
FROM worked_duties d
LEFT JOIN status_periods s
    ON s.person_id = d.person_id AND code <> 'LC' AND s.begin_utc < d.end_utc AND d.begin_utc < s.end_utc
