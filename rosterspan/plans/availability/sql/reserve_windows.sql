-- uses: blocked_time, prospective_rest
WITH unmerged AS (
    SELECT if(code = 'LC', 'reserve', 'blocked') AS kind, person_id, base, fleet, seat, begin_utc, end_utc
    FROM blocked_time
    UNION ALL
    SELECT 'rested', person_id, NULL, NULL, NULL, valid_begin_utc, valid_end_utc
    FROM prospective_rest
    WHERE valid_begin_utc IS NOT NULL
),
steps AS (
    SELECT kind, person_id, base, fleet, seat, instant, sum(step) AS step
    FROM (SELECT *, unnest([begin_utc, end_utc]) AS instant, unnest([1, -1]) AS step FROM unmerged)
    GROUP BY ALL
),
turns AS (
    SELECT *, sum(step) OVER (PARTITION BY kind, person_id, base, fleet, seat ORDER BY instant) AS depth
    FROM steps
    QUALIFY depth IN (0, step)
),
stretches AS (
    SELECT *, instant AS b, lead(instant) OVER (PARTITION BY kind, person_id, base, fleet, seat ORDER BY instant) AS e
    FROM turns
)
SELECT DISTINCT
    r.person_id, r.base, r.fleet, r.seat, greatest(r.b, f.b) AS begin_utc, least(r.e, f.e) AS end_utc,
    coalesce(v.e < least(r.e, f.e), true)::INTEGER AS violation_30_168
FROM stretches r
JOIN stretches f ON f.person_id = r.person_id AND f.kind = 'blocked' AND f.depth = 0 AND f.b < r.e AND r.b < f.e
LEFT JOIN stretches v ON v.person_id = r.person_id AND v.kind = 'rested' AND v.depth > 0 AND f.b < v.e AND v.b < f.e
WHERE r.kind = 'reserve' AND r.depth > 0
