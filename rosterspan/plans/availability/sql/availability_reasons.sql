-- uses: run_parameters, next_day_availability, category_in_force, full_schedule, local_windows
WITH tomorrow AS (SELECT * FROM local_windows JOIN run_parameters ON local_begin::DATE = target_day)
SELECT
    person_id,
    CASE
        WHEN person_id IN (SELECT person_id FROM next_day_availability) THEN 'available'
        WHEN person_id NOT IN (SELECT person_id FROM category_in_force) THEN 'no_category'
        WHEN person_id NOT IN (SELECT person_id FROM full_schedule WHERE code = 'LC') THEN 'no_reserve'
        WHEN person_id NOT IN (SELECT person_id FROM local_windows) THEN 'no_window'
        WHEN person_id NOT IN (SELECT person_id FROM local_windows WHERE zone IS NOT NULL) THEN 'unknown_base'
        WHEN person_id NOT IN (SELECT person_id FROM tomorrow) THEN 'other_day'
        WHEN person_id NOT IN (SELECT person_id FROM tomorrow WHERE seconds >= 64799) THEN 'too_short'
        ELSE 'rest_rule'
    END AS reason
FROM person
