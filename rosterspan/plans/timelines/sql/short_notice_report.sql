-- uses: status_periods
SELECT
    bid_period, code, count(*) AS statuses,
    count(*) FILTER (notice <= 0) AS recorded_late,
    count(*) FILTER (notice > 0 AND notice < 18 * 3600) AS short_notice,
    list(notice ORDER BY notice)[(count(*) + 1) // 2] AS median_notice_seconds
FROM (SELECT *, date_sub('second', created_utc, begin_utc) AS notice FROM status_periods)
GROUP BY bid_period, code
