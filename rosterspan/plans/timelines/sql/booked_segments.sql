-- uses: status_periods, worked_duties
-- Each person's timeline cut at every bound, with the number of bookings of each kind in progress.
WITH bookings AS (
    SELECT person_id, begin_utc, end_utc, CASE WHEN code = 'LC' THEN 'reserve' WHEN rest = 1 THEN 'rest' END AS kind
    FROM status_periods
    UNION ALL
    SELECT person_id, begin_utc, end_utc, 'duty' FROM worked_duties
),
segments AS (
    SELECT person_id, b, lead(b) OVER (PARTITION BY person_id ORDER BY b) AS e
    FROM (SELECT DISTINCT person_id, unnest([begin_utc, end_utc]) AS b FROM bookings)
    QUALIFY e IS NOT NULL
)
SELECT
    s.person_id, b, e,
    count(begin_utc) AS booked,
    count(*) FILTER (kind = 'reserve') AS reserves,
    count(*) FILTER (kind = 'rest') AS rests,
    count(*) FILTER (kind = 'duty') AS duties
FROM segments s LEFT JOIN bookings k ON k.person_id = s.person_id AND begin_utc <= b AND b < end_utc
GROUP BY ALL
