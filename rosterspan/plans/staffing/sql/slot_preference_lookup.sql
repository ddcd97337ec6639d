-- A lookup in two parallel lists per person.
WITH lists AS (
    SELECT
        person_id,
        list({key: preference_no, value: request_type} ORDER BY begin_local DESC NULLS LAST, request_type NULLS LAST)
            AS entries
    FROM standby_request
    GROUP BY person_id
),
found AS (
    SELECT slot_id, person_id, preference_no, [entry FOR entry IN entries IF entry.key = preference_no] AS matches
    FROM standby_slot LEFT JOIN lists USING (person_id)
    WHERE person_id IS NOT NULL
)
SELECT * EXCLUDE (matches), if(len(matches) > 0, matches[1].value, 'not found') AS request_type FROM found
