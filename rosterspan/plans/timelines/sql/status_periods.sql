-- uses: standing_statuses, coded_activities
WITH cleaned AS (
    SELECT
        status_id, person_id, role, bid_period, code, rest,
        date_trunc('second', created_utc) AS created_utc,
        date_trunc('second', s.begin_utc) AS begin_utc,
        date_trunc('second', s.end_utc) + to_minutes((minute(s.end_utc) = 59)::INTEGER) AS end_utc
    FROM standing_statuses s JOIN coded_activities USING (code_id)
    WHERE active = 'Y' AND s.begin_utc < s.end_utc
)
SELECT *, date_sub('second', begin_utc, end_utc) AS seconds FROM cleaned WHERE begin_utc < end_utc
