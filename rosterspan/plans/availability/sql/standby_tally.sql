-- uses: run_parameters, schedule_activities
SELECT person_id, count(*) AS standby_count, max(begin_utc) AS last_begin_utc, max(end_utc) AS last_end_utc
FROM schedule_activities
WHERE code = 'SC' AND bid_period IN (
    SELECT p.bid_period
    FROM bid_period p JOIN run_parameters ON role = 'P' AND target_day BETWEEN start_date AND end_date
)
GROUP BY person_id
