-- uses: status_periods, booked_segments
WITH winners AS (
    SELECT DISTINCT ON (person_id, b) person_id, b, e, status_id, code
    FROM booked_segments JOIN status_periods USING (person_id)
    WHERE begin_utc <= b AND b < end_utc
    ORDER BY created_utc DESC, status_id DESC
),
linked AS (SELECT *, lag(e) OVER (PARTITION BY status_id ORDER BY b) < b AS apart FROM winners)
SELECT person_id, min(b) AS begin_utc, max(e) AS end_utc, status_id, code
FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY status_id ORDER BY b) AS stretch FROM linked)
GROUP BY person_id, status_id, code, stretch
