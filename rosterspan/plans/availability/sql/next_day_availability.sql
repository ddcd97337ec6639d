-- uses: run_parameters, local_windows, standby_tally
WITH chosen AS (
    SELECT
        *,
        timezone(zone, timezone('UTC', last_begin_utc)) AS last_begin,
        timezone(zone, timezone('UTC', last_end_utc)) AS last_end
    FROM local_windows
    JOIN run_parameters ON local_begin::DATE = target_day
    JOIN person USING (person_id)
    LEFT JOIN standby_tally USING (person_id)
    WHERE seconds >= 64799
    QUALIFY rank() OVER (PARTITION BY person_id ORDER BY end_utc) = 1
        AND rank() OVER (PARTITION BY person_id ORDER BY violation_30_168) = 1
)
SELECT DISTINCT
    as_of AS data_as_of, p.bid_period, person_id, p.role, seat, base, fleet,
    (begin_utc::DATE - coalesce(seniority_date, hire_date))::INTEGER AS seniority,
    target_day AS availability_date,
    local_begin AS begin_local,
    local_end - to_minutes((minute(local_end) = 0)::INTEGER) AS end_local,
    last_begin AS last_standby_begin_local,
    last_end - to_minutes((minute(last_end) = 0)::INTEGER) AS last_standby_end_local,
    greatest(local_end::DATE - target_day, 1)::INTEGER AS availability_days,
    6 AS standby_allowed, coalesce(standby_count, 0) AS standby_count, NULL::INTEGER AS expire_count,
    violation_30_168, as_of AS updated_utc
FROM chosen JOIN bid_period p ON p.role = 'P' AND target_day BETWEEN start_date AND end_date
