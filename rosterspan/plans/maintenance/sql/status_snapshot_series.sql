-- One snapshot per run date of the season.
WITH runs AS (
    SELECT day::DATE AS run_date, timezone('UTC', timezone('America/New_York', day + to_hours(11))) AS as_of
    FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS days (day)
)
SELECT run_date, code_id, count(DISTINCT status_id) AS statuses
FROM runs JOIN activity_status ON valid_from <= as_of AND coalesce(valid_to > as_of, true)
WHERE active = 'Y'
GROUP BY ALL
