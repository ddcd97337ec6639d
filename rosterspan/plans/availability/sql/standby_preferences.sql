-- uses: run_parameters, quota_remaining
SELECT DISTINCT
    bid_period, person_id, begin_local::DATE AS availability_date, 'P' AS role,
    category[7:8] AS seat, category[1:3] AS base, category[4:6] AS fleet, begin_local, end_local, preference_no,
    if(request_type = 'V', 'if_needed', 'yellow_slip') AS preference_type, expire_count, as_of AS updated_utc
FROM standby_request
JOIN person_category USING (person_id)
JOIN run_parameters ON begin_local < target_day + TIME '23:59:59' AND end_local > target_day::TIMESTAMP
WHERE request_type IN ('T', 'V') AND valid_to IS NULL
    AND begin_local BETWEEN effective_date::TIMESTAMP AND expiry_date::TIMESTAMP
    AND person_id IN (SELECT person_id FROM quota_remaining)
