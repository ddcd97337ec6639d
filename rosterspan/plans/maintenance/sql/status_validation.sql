-- The distinct status rows that belong in the quarantine.
SELECT
    status_id, valid_from, person_id,
    CASE
        WHEN begin_utc IS NULL OR end_utc IS NULL THEN 'missing_time'
        WHEN end_utc < begin_utc THEN 'inverted'
        WHEN end_utc = begin_utc THEN 'empty'
        WHEN code_id NOT IN (SELECT code_id FROM activity_code) THEN 'unknown_code'
        WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'unknown_person'
    END AS reason,
    copies
FROM (SELECT *, count(*) AS copies FROM activity_status GROUP BY ALL)
WHERE reason IS NOT NULL
