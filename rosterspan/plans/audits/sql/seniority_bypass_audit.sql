-- uses: period_subtract, base_zones
WITH awards AS (
    SELECT *, begin_local::DATE AS day
    FROM standby_slot
    WHERE person_id IS NOT NULL AND begin_local < end_local AND coalesce(history_type NOT IN ('E', 'D'), true)
),
days AS (SELECT DISTINCT day FROM awards),
numbers AS (
    SELECT person_id, day, min(seniority_no) AS seniority
    FROM seniority JOIN days ON day BETWEEN effective_date AND expiry_date
    GROUP BY ALL
),
homes AS (
    SELECT DISTINCT ON (person_id, day) person_id, day, category
    FROM person_category JOIN days ON day BETWEEN effective_date AND expiry_date
    WHERE valid_to IS NULL
    ORDER BY person_id, day, effective_date DESC, valid_from DESC, category
),
held AS (FROM awards LEFT JOIN numbers USING (person_id, day)),
others AS (
    FROM homes JOIN numbers USING (person_id, day) JOIN base_zones ON base = category[1:3]
    ANTI JOIN awards USING (person_id, day)
),
passed AS (
    SELECT DISTINCT slot_id, o.person_id AS other, o.seniority AS number
    FROM held h
    JOIN others o ON o.day = h.day AND o.category = h.category AND o.seniority < h.seniority
    JOIN standby_request r
        ON r.person_id = o.person_id AND r.begin_local <= h.begin_local AND r.end_local >= h.end_local
    JOIN period_subtract f ON f.person_id = o.person_id
    WHERE request_type = 'T'
        AND timezone(zone, timezone('UTC', f.begin_utc)) <= h.begin_local
        AND timezone(zone, timezone('UTC', f.end_utc)) >= h.end_local
)
SELECT
    slot_id, person_id, seniority,
    count(other) AS passed_over, first(other ORDER BY number, other) AS first_person_id
FROM held LEFT JOIN passed USING (slot_id)
GROUP BY ALL
