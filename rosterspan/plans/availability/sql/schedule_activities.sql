-- uses: status_timeline
WITH steps AS (
    SELECT person_id, base, fleet, seat, bid_period, code, rest, instant, sum(step) AS step
    FROM (SELECT *, unnest([begin_utc, end_utc]) AS instant, unnest([1, -1]) AS step FROM status_timeline)
    GROUP BY ALL
),
-- A merged period begins where the depth leaves zero and ends where it returns there.
turns AS (
    SELECT *, sum(step) OVER (PARTITION BY person_id, base, fleet, seat, bid_period, code ORDER BY instant) AS depth
    FROM steps
    QUALIFY depth IN (0, step)
)
SELECT
    person_id, base, fleet, seat, bid_period, code, rest, instant AS begin_utc,
    lead(instant) OVER (PARTITION BY person_id, base, fleet, seat, bid_period, code ORDER BY instant) AS end_utc
FROM turns
QUALIFY depth > 0
