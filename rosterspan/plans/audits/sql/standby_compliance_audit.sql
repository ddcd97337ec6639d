-- uses: status_periods, worked_duties, booked_segments
WITH opening AS (
    SELECT *, coalesce(begin_utc > max(end_utc) OVER earlier, true)::INTEGER AS opens
    FROM status_periods
    WINDOW earlier AS (
        PARTITION BY person_id, code, bid_period ORDER BY begin_utc, status_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
chained AS (
    SELECT *, sum(opens) OVER (PARTITION BY person_id, code, bid_period ORDER BY begin_utc, status_id) AS chain
    FROM opening
),
entries AS (
    SELECT person_id, bid_period, code, rest,
        min(begin_utc) AS begin_utc, max(end_utc) AS end_utc, min(created_utc) AS created_utc
    FROM chained
    GROUP BY person_id, bid_period, code, rest, chain
    UNION ALL
    SELECT person_id, NULL, 'a trip', 0, min(begin_utc), max(end_utc), NULL
    FROM worked_duties
    GROUP BY person_id, trip_id
),
pauses AS (
    SELECT person_id, lag(e) OVER (PARTITION BY person_id ORDER BY b) AS free_from, b AS free_until
    FROM booked_segments
    WHERE booked > rests
)
SELECT
    person_id, bid_period, begin_utc, end_utc, created_utc,
    (begin_utc < created_utc + to_hours(18))::INTEGER AS short_notice,
    (EXISTS (
        FROM entries e
        WHERE e.person_id = s.person_id AND e.code != 'LC' AND e.begin_utc < s.begin_utc
            AND s.begin_utc < e.end_utc + to_hours(if(
                e.rest = 1 AND date_sub('second', e.begin_utc, e.end_utc) >= 86399
                    AND e.end_utc > s.created_utc + to_hours(12),
                10, 18
            ))
    ))::INTEGER AS in_buffer,
    (NOT EXISTS (
        FROM pauses p
        WHERE p.person_id = s.person_id AND free_until <= s.begin_utc
            AND greatest(free_from, s.begin_utc - to_hours(168)) + to_hours(30) <= free_until
    ))::INTEGER AS violation_30_168,
    (row_number() OVER (PARTITION BY person_id, bid_period ORDER BY begin_utc) > (
        SELECT coalesce(max(standby_allowed), 0)
        FROM monthly_quota q
        WHERE q.person_id = s.person_id AND q.bid_period = s.bid_period
    ))::INTEGER AS over_quota
FROM entries s
WHERE code = 'SC'
