-- uses: run_parameters, category_in_force
WITH legs AS (
    SELECT
        c.person_id, base, fleet, seat, t.bid_period, pairing_no, trip_date, t.trip_id, d.duty_seq, leg_seq,
        coalesce(COLUMNS('^(flight_leg|flight_history|ground_leg|other_leg)_id$'), -1),
        date_trunc('second', min(sched_report_utc) OVER duty) AS begin_utc,
        date_trunc('second', max(actual_release_utc) OVER duty) + INTERVAL 1 MINUTE AS released
    FROM run_parameters
    JOIN trip t ON t.valid_from <= as_of AND coalesce(t.valid_to > as_of, true)
    JOIN trip_duty d ON d.trip_id = t.trip_id AND d.valid_from <= as_of AND coalesce(d.valid_to > as_of, true)
    JOIN trip_leg l ON l.trip_id = d.trip_id AND l.duty_seq = d.duty_seq
        AND l.valid_from <= as_of AND coalesce(l.valid_to > as_of, true)
    JOIN category_in_force c ON c.person_id = l.person_id
    JOIN bid_period p ON p.bid_period = t.bid_period AND p.role = 'P'
    WHERE upper(rtrim(t.action, ' ')) <> 'DELETE' AND upper(rtrim(l.action, ' ')) <> 'DELETE'
        AND sched_report_local::DATE <= expiry_date AND sched_release_local::DATE >= effective_date
        AND target_day BETWEEN p.start_date - 45 AND p.end_date + 45
    WINDOW duty AS (PARTITION BY t.trip_id, d.duty_seq, c.person_id, t.bid_period, pairing_no, trip_date)
)
SELECT * EXCLUDE (released), released + to_days((begin_utc > released)::INTEGER) AS end_utc
FROM legs
WHERE begin_utc < end_utc
