-- uses: status_timeline, layover_periods, idle_gaps
WITH unmerged AS (
    SELECT 'activity' AS origin, person_id, created_utc, begin_utc, end_utc FROM status_timeline WHERE rest = 1
    UNION ALL
    SELECT 'layover', person_id, TIMESTAMP '1900-01-01', begin_utc, end_utc FROM layover_periods
),
steps AS (
    SELECT origin, person_id, created_utc, instant, sum(step) AS step
    FROM (SELECT *, unnest([begin_utc, end_utc]) AS instant, unnest([1, -1]) AS step FROM unmerged)
    GROUP BY ALL
),
turns AS (
    SELECT *, sum(step) OVER (PARTITION BY origin, person_id, created_utc ORDER BY instant) AS depth
    FROM steps
    QUALIFY depth IN (0, step)
)
SELECT person_id, created_utc, begin_utc, end_utc FROM idle_gaps
UNION
SELECT
    person_id, created_utc, instant,
    lead(instant) OVER (PARTITION BY origin, person_id, created_utc ORDER BY instant)
FROM turns
QUALIFY depth > 0
