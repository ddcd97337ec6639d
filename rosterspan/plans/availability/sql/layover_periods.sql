-- uses: run_parameters, duty_periods
WITH pairings AS (SELECT DISTINCT person_id, base, fleet, seat, bid_period, pairing_no, trip_date FROM duty_periods),
crew AS (
    SELECT DISTINCT trip_id, person_id
    FROM trip_leg JOIN run_parameters ON valid_from <= as_of AND coalesce(valid_to > as_of, true)
    WHERE upper(rtrim(action, ' ')) NOT IN ('DELETE', 'NOOP')
)
SELECT
    p.*,
    date_trunc('second', actual_release_utc) AS begin_utc,
    begin_utc + to_minutes(layover_minutes) AS end_utc
FROM run_parameters
JOIN trip t ON t.valid_from <= as_of AND coalesce(t.valid_to > as_of, true)
JOIN trip_duty d ON d.trip_id = t.trip_id AND d.valid_from <= as_of AND coalesce(d.valid_to > as_of, true)
JOIN crew c ON c.trip_id = t.trip_id
JOIN pairings p ON p.person_id = c.person_id AND p.pairing_no = t.pairing_no AND p.trip_date = t.trip_date
WHERE upper(rtrim(t.action, ' ')) NOT IN ('DELETE', 'NOOP') AND layover_minutes > 0 AND actual_release_utc IS NOT NULL
