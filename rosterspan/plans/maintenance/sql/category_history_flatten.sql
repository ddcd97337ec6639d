-- The winning category can only change on a date on which a range begins or has just ended.
WITH ranges AS (SELECT * FROM person_category WHERE valid_to IS NULL),
winners AS (
    SELECT DISTINCT ON (d.person_id, day) d.person_id, day, category
    FROM (SELECT person_id, unnest([effective_date, expiry_date + 1]) AS day FROM ranges) d
    LEFT JOIN ranges r ON r.person_id = d.person_id AND day BETWEEN effective_date AND expiry_date
    ORDER BY effective_date DESC, valid_from DESC, category
),
changes AS (
    SELECT * FROM winners QUALIFY category IS DISTINCT FROM lag(category) OVER (PARTITION BY person_id ORDER BY day)
)
SELECT person_id, day AS first_date, lead(day) OVER (PARTITION BY person_id ORDER BY day) - 1 AS last_date, category
FROM changes
QUALIFY category IS NOT NULL
