-- uses: run_parameters, next_day_availability, local_windows, status_periods, worked_duties
-- Each listing's day is cut at every bound, and each piece goes to the first outcome that covers it.
WITH offers AS (
    SELECT DISTINCT
        run_date, w.person_id, w.base, begin_utc,
        least(end_utc, timezone('UTC', timezone(zone, (target_day + 1)::TIMESTAMP))) AS end_utc
    FROM local_windows w
    JOIN next_day_availability a ON a.person_id = w.person_id AND a.base = w.base AND a.begin_local = w.local_begin
    JOIN run_parameters ON availability_date = target_day
),
bookings AS (
    SELECT person_id, begin_utc, end_utc, 1 AS outcome FROM worked_duties
    UNION ALL
    SELECT person_id, begin_utc, end_utc,
        CASE WHEN code = 'SC' THEN 2 WHEN rest = 1 THEN 3 WHEN code != 'LC' THEN 4 ELSE 5 END
    FROM status_periods
),
layers AS (
    SELECT run_date, o.person_id, base,
        greatest(o.begin_utc, k.begin_utc) AS b, least(o.end_utc, k.end_utc) AS e, outcome
    FROM offers o JOIN bookings k ON k.person_id = o.person_id AND k.begin_utc < o.end_utc AND o.begin_utc < k.end_utc
    UNION ALL
    SELECT *, 6 FROM offers
),
pieces AS (
    SELECT *, lead(since) OVER (PARTITION BY person_id, base ORDER BY since) AS until
    FROM (SELECT DISTINCT person_id, base, unnest([b, e]) AS since FROM layers)
),
settled AS (
    SELECT run_date, person_id, base, since, date_sub('second', since, until) AS seconds, min(outcome) AS outcome
    FROM pieces JOIN layers USING (person_id, base)
    WHERE b <= since AND since < e
    GROUP BY ALL
)
SELECT
    run_date, person_id, base,
    sum(seconds)::BIGINT AS offered_seconds,
    sum(if(outcome = 1, seconds, 0))::BIGINT AS flown_seconds,
    sum(if(outcome = 2, seconds, 0))::BIGINT AS standby_seconds,
    sum(if(outcome = 3, seconds, 0))::BIGINT AS rest_seconds,
    sum(if(outcome = 4, seconds, 0))::BIGINT AS other_seconds,
    sum(if(outcome = 5, seconds, 0))::BIGINT AS unused_seconds,
    sum(if(outcome = 6, seconds, 0))::BIGINT AS released_seconds
FROM settled
GROUP BY ALL
