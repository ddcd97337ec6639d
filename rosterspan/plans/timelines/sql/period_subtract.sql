-- uses: booked_segments
WITH numbered AS (
    SELECT *, reserves > 0 AND reserves = booked AS unused,
        count(*) FILTER (NOT unused) OVER (PARTITION BY person_id ORDER BY b) AS stretch
    FROM booked_segments
)
SELECT person_id, min(b) AS begin_utc, max(e) AS end_utc, date_sub('second', min(b), max(e)) AS seconds
FROM numbered
WHERE unused
GROUP BY person_id, stretch
