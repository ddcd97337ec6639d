-- Every trip version with every duty version that holds at a common instant.
SELECT DISTINCT
    trip_id, duty_seq, t.valid_from AS trip_valid_from, d.valid_from AS duty_valid_from,
    greatest(t.valid_from, d.valid_from) AS valid_from, least(t.valid_to, d.valid_to) AS valid_to,
    action, actual_release_utc, layover_minutes
FROM trip t JOIN trip_duty d USING (trip_id)
WHERE coalesce(greatest(t.valid_from, d.valid_from) < least(t.valid_to, d.valid_to), true)
