-- uses: run_parameters, standby_versions
SELECT
    run_date, slot_id, recorded_utc, source_seq, state, 'P' AS role,
    category[7:8] AS seat, category[1:3] AS base, category[4:6] AS fleet,
    t.* EXCLUDE (slot_id, recorded_utc, source_seq, state, category),
    (s.status_id IS NOT NULL)::INTEGER AS still_assigned
FROM standby_slot t
JOIN run_parameters ON t.begin_local::DATE - run_date BETWEEN 0 AND 3
LEFT JOIN standby_versions s ON s.person_id = t.person_id AND s.valid_to IS NULL
    AND s.begin_local BETWEEN t.begin_local - to_hours(2) AND t.end_local + to_hours(2)
WHERE coalesce(history_type NOT IN ('E', 'D'), true) AND (still_assigned = 1 OR state = 'O')
