-- uses: quota_remaining, standby_preferences, open_slots
WITH both_sides AS (
    SELECT
        base, fleet, seat, person_id, violation_30_168 = 0 AND standby_remaining > 0 AS is_usable,
        person_id IN (SELECT person_id FROM standby_preferences) AS volunteered
    FROM quota_remaining
    UNION ALL BY NAME
    SELECT base, fleet, seat, slot_id, still_assigned FROM open_slots WHERE begin_local::DATE = run_date + 1
)
SELECT
    base, fleet, seat,
    count(DISTINCT person_id) AS available,
    count(DISTINCT person_id) FILTER (is_usable) AS usable,
    count(DISTINCT person_id) FILTER (is_usable AND volunteered) AS volunteers,
    count(DISTINCT slot_id) FILTER (still_assigned = 0) AS unassigned_slots,
    count(DISTINCT slot_id) FILTER (still_assigned = 1) AS assigned_slots,
    greatest(unassigned_slots - usable, 0) AS shortfall
FROM both_sides
GROUP BY base, fleet, seat
