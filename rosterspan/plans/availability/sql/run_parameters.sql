-- The run that the other statements describe. Set the variables run_date and as_of to pick another.
SELECT
    run_date,
    run_date + 1 AS target_day,
    coalesce(
        getvariable('as_of')::TIMESTAMP,
        timezone('UTC', timezone('America/New_York', run_date + TIME '11:00'))
    ) AS as_of
FROM (SELECT coalesce(getvariable('run_date')::DATE, DATE '2024-01-15') AS run_date)
