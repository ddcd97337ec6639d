-- Child keys looked up in their parent tables, with every key as text.
WITH children (check_name, parent, key) AS (
    SELECT 'status_code', 'activity_code', code_id::VARCHAR FROM activity_status
    UNION ALL SELECT 'duty_trip', 'trip', trip_id::VARCHAR FROM trip_duty
    UNION ALL SELECT 'leg_duty', 'trip_duty', trip_id || '/' || duty_seq FROM trip_leg
    UNION ALL SELECT 'status_person', 'person', person_id FROM activity_status
    UNION ALL SELECT 'status_category', 'person_category', person_id FROM activity_status
    UNION ALL SELECT 'leg_person', 'person', person_id FROM trip_leg
    UNION ALL SELECT 'quota_seniority', 'seniority', person_id FROM monthly_quota
    UNION ALL SELECT 'request_category', 'person_category', person_id FROM standby_request
    UNION ALL SELECT 'slot_person', 'person', person_id FROM standby_slot
),
parents (parent, key) AS (
    SELECT 'activity_code', code_id::VARCHAR FROM activity_code
    UNION SELECT 'trip', trip_id::VARCHAR FROM trip
    UNION SELECT 'trip_duty', trip_id || '/' || duty_seq FROM trip_duty
    UNION SELECT 'person', person_id FROM person
    UNION SELECT 'person_category', person_id FROM person_category
    UNION SELECT 'seniority', person_id FROM seniority
)
SELECT
    check_name,
    count(c.key) AS checked_rows,
    count(c.key) FILTER (p.key IS NULL) AS orphan_rows,
    count(DISTINCT c.key) FILTER (p.key IS NULL) AS orphan_keys
FROM children c LEFT JOIN parents p ON p.parent = c.parent AND p.key = c.key
GROUP BY check_name
