-- uses: schedule_activities, duty_periods, layover_periods
SELECT
    person_id, base, fleet, seat, bid_period, 'xROTN' AS code, pairing_no, trip_date,
    min(begin_utc) AS begin_utc, max(end_utc) AS end_utc, 0 AS rest
FROM duty_periods
GROUP BY person_id, base, fleet, seat, bid_period, pairing_no, trip_date
UNION ALL BY NAME
SELECT *, 'xROTN_LYVRRST' AS code, 1 AS rest FROM layover_periods
UNION ALL BY NAME
SELECT * FROM schedule_activities
