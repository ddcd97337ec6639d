-- Each distinct version compared with the next one of its record.
WITH versions (table_name, record_id, duty_seq, leg_seq, valid_from, valid_to) AS (
    SELECT 'trip_leg', trip_id, duty_seq, leg_seq, valid_from, valid_to FROM trip_leg
    UNION SELECT 'trip_duty', trip_id, duty_seq, NULL, valid_from, valid_to FROM trip_duty
    UNION SELECT 'trip', trip_id, NULL, NULL, valid_from, valid_to FROM trip
    UNION SELECT 'activity_status', status_id, NULL, NULL, valid_from, valid_to FROM activity_status
)
SELECT
    *,
    lead(valid_from) OVER (PARTITION BY table_name, record_id, duty_seq, leg_seq ORDER BY valid_from)
        AS next_valid_from,
    CASE WHEN valid_to IS NULL THEN 'unclosed' WHEN valid_to > next_valid_from THEN 'overlap' ELSE 'gap' END AS flaw
FROM versions
QUALIFY next_valid_from IS NOT NULL AND valid_to IS DISTINCT FROM next_valid_from
