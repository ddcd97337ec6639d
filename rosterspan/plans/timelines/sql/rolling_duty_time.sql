-- uses: worked_duties, booked_segments
SELECT
    person_id, trip_id, duty_seq,
    (
        SELECT sum(date_sub('second', greatest(b, d.end_utc - to_hours(168)), e))::BIGINT
        FROM booked_segments s
        WHERE s.person_id = d.person_id AND duties > 0 AND e <= d.end_utc AND e > d.end_utc - to_hours(168)
    ) AS duty_seconds_168h,
    (
        SELECT min(greatest(date_sub('second', earlier.end_utc, d.begin_utc), 0))
        FROM worked_duties earlier
        WHERE earlier.person_id = d.person_id AND earlier.begin_utc < d.begin_utc
    ) AS rest_before_seconds
FROM worked_duties d
