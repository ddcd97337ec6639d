-- A flight differs if it is listed at only one of the two instants.
WITH flights AS (
    SELECT person_id, flight_leg_id, count(DISTINCT as_of) = 1 AS differs
    FROM (VALUES (TIMESTAMP '2024-01-08 16:00:00'), (TIMESTAMP '2024-01-15 16:00:00')) AS instants (as_of)
    JOIN trip_leg ON valid_from <= as_of AND coalesce(valid_to > as_of, true)
    WHERE upper(rtrim(action, ' ')) <> 'DELETE' AND person_id IS NOT NULL AND flight_leg_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    person_id,
    coalesce(string_agg(flight_leg_id, ',' ORDER BY flight_leg_id) FILTER (differs), '') AS difference,
    count(*) FILTER (differs) AS differing,
    max(flight_leg_id) FILTER (differs) AS largest
FROM flights
GROUP BY person_id
