-- uses: status_periods
SELECT x.status_id, x.person_id, count(*) - 1 AS overlapping
FROM status_periods x
JOIN status_periods y ON y.person_id = x.person_id AND y.begin_utc < x.end_utc AND x.begin_utc < y.end_utc
GROUP BY ALL
