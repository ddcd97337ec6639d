-- uses: status_periods
SELECT
    person_id, role, p.bid_period, code, count(*) AS statuses,
    sum(date_sub('second', greatest(begin_utc, start_date), least(end_utc, end_date + 1)))::BIGINT AS seconds
FROM status_periods JOIN bid_period p USING (role)
WHERE greatest(begin_utc, start_date) < least(end_utc, end_date + 1)
GROUP BY ALL
