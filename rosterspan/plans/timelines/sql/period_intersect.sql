-- uses: worked_duties, period_coalesce
SELECT *, date_sub('second', begin_utc, end_utc) AS seconds
FROM (
    SELECT
        person_id, trip_id, duty_seq, r.begin_utc AS reserve_begin_utc,
        greatest(d.begin_utc, r.begin_utc) AS begin_utc, least(d.end_utc, r.end_utc) AS end_utc
    FROM worked_duties d JOIN period_coalesce r USING (person_id)
    WHERE code = 'LC'
)
WHERE begin_utc < end_utc
