-- uses: run_parameters, coded_activities, category_in_force
WITH cleaned AS (
    SELECT DISTINCT
        struct_pack(
            person_id, base, fleet, seat, bid_period, code, created_utc := date_trunc('second', created_utc), rest
        ) AS label,
        date_trunc('second', begin_utc) AS b,
        date_trunc('second', end_utc) + to_minutes((minute(end_utc) = 59)::INTEGER) AS e
    FROM activity_status
    JOIN run_parameters ON valid_from <= as_of AND coalesce(valid_to > as_of, true)
    JOIN coded_activities USING (code_id)
    JOIN category_in_force USING (person_id)
    WHERE role = 'P' AND active = 'Y' AND begin_utc < end_utc AND b < e
        AND begin_utc::DATE <= expiry_date AND end_utc::DATE >= effective_date
        AND EXISTS (
            FROM bid_period p
            WHERE p.role = 'P' AND target_day BETWEEN p.start_date - 30 AND p.end_date + 30
                AND begin_utc::DATE <= p.end_date + 30 AND end_utc::DATE >= p.start_date - 30
        )
),
-- A merged period runs from a begin that nothing leads into to the next end that nothing continues.
begins AS (
    SELECT DISTINCT label, b FROM cleaned x
    WHERE NOT EXISTS (FROM cleaned y WHERE y.label IS NOT DISTINCT FROM x.label AND y.b < x.b AND x.b <= y.e)
),
ends AS (
    SELECT label, e FROM cleaned x
    WHERE NOT EXISTS (FROM cleaned y WHERE y.label IS NOT DISTINCT FROM x.label AND y.b <= x.e AND x.e < y.e)
)
SELECT
    label.*, b AS begin_utc,
    (SELECT min(e) FROM ends WHERE ends.label IS NOT DISTINCT FROM begins.label AND e > b) AS end_utc
FROM begins
