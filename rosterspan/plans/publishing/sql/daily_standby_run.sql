-- uses: quota_remaining, standby_preferences, open_slots
WITH results (result, row_count, person_count) AS (
    SELECT 'availability', count(*), count(DISTINCT nullif(person_id, '')) FROM quota_remaining
    UNION ALL SELECT 'preferences', count(*), count(DISTINCT nullif(person_id, '')) FROM standby_preferences
    UNION ALL SELECT 'slots', count(*), count(DISTINCT nullif(person_id, '')) FROM open_slots
)
SELECT result, unnest(['history', 'json', 'csv']) AS sink, row_count, person_count FROM results
