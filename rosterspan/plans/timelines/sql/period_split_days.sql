-- uses: status_periods, period_localize
WITH days AS (
    SELECT *, unnest(generate_series(begin_local::DATE, end_local::DATE, INTERVAL 1 DAY)) AS local_midnight
    FROM status_periods JOIN period_localize USING (status_id, person_id)
),
pieces AS (
    SELECT
        person_id, zone, code, local_midnight::DATE AS local_date,
        greatest(begin_utc, timezone('UTC', timezone(zone, local_midnight))) AS b,
        least(end_utc, timezone('UTC', timezone(zone, local_midnight + INTERVAL 1 DAY))) AS e
    FROM days
    WHERE b < e
),
-- Each piece counts with the part that no earlier piece has covered.
fresh AS (
    SELECT *, greatest(b, max(e) OVER earlier) AS fresh_from
    FROM pieces
    WINDOW earlier AS (
        PARTITION BY person_id, zone, code, local_date ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT person_id, zone, code, local_date, sum(date_sub('second', fresh_from, e))::BIGINT AS seconds
FROM fresh
WHERE fresh_from < e
GROUP BY ALL
