-- uses: status_periods
-- A merged period begins where no other period of the group leads in.
WITH begins AS (
    SELECT DISTINCT person_id, code, begin_utc
    FROM status_periods x
    WHERE NOT EXISTS (
        FROM status_periods y
        WHERE y.person_id = x.person_id AND y.code = x.code AND y.begin_utc < x.begin_utc AND x.begin_utc <= y.end_utc
    )
)
SELECT b.person_id, b.code, b.begin_utc, max(s.end_utc) AS end_utc, count(*) AS statuses
FROM status_periods s ASOF JOIN begins b ON s.person_id = b.person_id AND s.code = b.code AND s.begin_utc >= b.begin_utc
GROUP BY ALL
