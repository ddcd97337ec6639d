-- uses: run_parameters, full_schedule
SELECT * FROM full_schedule
UNION ALL
SELECT * EXCLUDE (as_of, buffer_hours) REPLACE (
    'zPOST_' || code AS code,
    end_utc AS begin_utc,
    greatest(end_utc + to_hours(buffer_hours), as_of + to_hours(18)) AS end_utc,
    0 AS rest
)
FROM (
    SELECT
        s.*, as_of,
        if(rest = 1 AND epoch(end_utc - begin_utc) >= 86399 AND end_utc > as_of + to_hours(12), 10, 18) AS buffer_hours
    FROM full_schedule s JOIN run_parameters ON code <> 'LC'
)
