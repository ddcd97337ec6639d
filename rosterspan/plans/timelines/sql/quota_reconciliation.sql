-- uses: status_periods
WITH standbys AS (SELECT * FROM status_periods WHERE code = 'SC' AND bid_period IS NOT NULL),
found AS (
    SELECT person_id, bid_period, count(DISTINCT begin_utc) AS merged
    FROM standbys x
    WHERE NOT EXISTS (
        FROM standbys y
        WHERE y.person_id = x.person_id AND y.bid_period = x.bid_period
            AND y.begin_utc < x.begin_utc AND x.begin_utc <= y.end_utc
    )
    GROUP BY ALL
),
quotas AS (SELECT person_id, bid_period, max(standby_count) AS recorded FROM monthly_quota GROUP BY ALL)
SELECT
    person_id, bid_period, coalesce(merged, 0) AS scheduled, recorded,
    coalesce(['quota_lower', 'equal', 'quota_higher'][sign(recorded - scheduled) + 2], 'unrecorded') AS verdict
FROM found FULL JOIN quotas USING (person_id, bid_period)
