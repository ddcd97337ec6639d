-- uses: worked_duties, booked_segments
WITH pauses AS (
    SELECT person_id, lag(e) OVER (PARTITION BY person_id ORDER BY b) AS free_from, b AS free_until
    FROM booked_segments
    WHERE booked > rests
)
SELECT
    person_id, trip_id, duty_seq, begin_utc,
    greatest(max(date_sub('second', greatest(free_from, begin_utc - to_hours(168)), free_until)), 0)
        AS longest_rest_seconds,
    (longest_rest_seconds < 30 * 3600)::INTEGER AS violation_30_168
FROM worked_duties JOIN pauses USING (person_id)
WHERE free_until <= begin_utc
GROUP BY person_id, trip_id, duty_seq, begin_utc
