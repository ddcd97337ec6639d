-- uses: status_periods
SELECT status_id, person_id, code, begin_utc, end_utc
FROM status_periods x
WHERE NOT EXISTS (
    FROM status_periods y
    WHERE y.person_id = x.person_id AND y.begin_utc <= x.begin_utc AND y.end_utc >= x.end_utc AND y.seconds > x.seconds
)
