-- uses: booked_segments
SELECT person_id, b AS begin_utc, e AS end_utc, date_sub('second', b, e) AS seconds
FROM booked_segments
WHERE booked = 0
