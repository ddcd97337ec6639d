-- uses: booked_segments
WITH rests AS (
    SELECT person_id, min(b) + to_hours(30) AS valid_begin, max(e) + to_hours(138) AS valid_end
    FROM (
        SELECT *, count(*) FILTER (rests = 0) OVER (PARTITION BY person_id ORDER BY b) AS stretch FROM booked_segments
    )
    WHERE rests > 0
    GROUP BY person_id, stretch
    HAVING date_sub('hour', min(b), max(e)) >= 30
),
linked AS (
    SELECT *, lag(valid_end) OVER (PARTITION BY person_id ORDER BY valid_begin) < valid_begin AS apart FROM rests
)
SELECT person_id, min(valid_begin) AS valid_begin_utc, max(valid_end) AS valid_end_utc, count(*) AS rests
FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY person_id ORDER BY valid_begin) AS span FROM linked)
GROUP BY person_id, span
