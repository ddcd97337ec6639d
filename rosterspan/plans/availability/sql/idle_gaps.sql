-- uses: full_schedule
SELECT
    x.person_id, 'OFLN' AS code, TIMESTAMP '1900-01-01' AS created_utc,
    x.end_utc AS begin_utc, min(later.begin_utc) AS end_utc
FROM full_schedule x
JOIN full_schedule later ON later.person_id = x.person_id AND later.begin_utc > x.end_utc
WHERE NOT EXISTS (
    FROM full_schedule y WHERE y.person_id = x.person_id AND y.begin_utc <= x.end_utc AND x.end_utc < y.end_utc
)
GROUP BY x.person_id, x.end_utc
