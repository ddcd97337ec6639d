-- uses: booked_segments
WITH numbered AS (
    SELECT *, booked - reserves AS depth,
        count(*) FILTER (depth < 2) OVER (PARTITION BY person_id ORDER BY b) AS stretch
    FROM booked_segments
)
SELECT person_id, min(b) AS begin_utc, max(e) AS end_utc, max(depth) AS peak
FROM numbered
WHERE depth >= 2
GROUP BY person_id, stretch
