-- uses: standing_statuses, base_zones
WITH placed AS (
    SELECT DISTINCT ON (status_id) status_id, person_id, begin_utc, begin_local, category[1:3] AS base
    FROM standing_statuses JOIN person_category c USING (person_id)
    WHERE active = 'Y' AND c.valid_to IS NULL AND begin_utc::DATE BETWEEN effective_date AND expiry_date
    ORDER BY effective_date DESC, c.valid_from DESC, category
)
SELECT
    status_id, person_id, zone, begin_local,
    timezone(zone, timezone('UTC', begin_utc)) AS expected_local,
    date_sub('second', expected_local, begin_local) AS off_by_seconds
FROM placed JOIN base_zones USING (base)
WHERE off_by_seconds IS DISTINCT FROM 0
