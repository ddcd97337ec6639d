-- uses: run_parameters, next_day_availability
WITH quotas AS (
    SELECT q.*, seniority_no
    FROM monthly_quota q
    JOIN seniority USING (person_id)
    JOIN run_parameters ON target_day BETWEEN effective_date AND expiry_date
)
SELECT DISTINCT
    a.* EXCLUDE (standby_allowed)
        REPLACE (seniority_no AS seniority, coalesce(q.standby_count, 0)::BIGINT AS standby_count),
    coalesce(q.standby_allowed, 0) AS standby_allowed, pickup_limit_minutes, guarantee_minutes,
    coalesce(q.standby_allowed, 0)::BIGINT - coalesce(q.standby_count, 0) AS standby_remaining
FROM next_day_availability a LEFT JOIN quotas q ON q.person_id = a.person_id AND q.bid_period = a.bid_period
