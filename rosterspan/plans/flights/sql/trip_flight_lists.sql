-- uses: standing_legs
WITH duties AS (
    SELECT trip_id, duty_seq, string_agg(flight_leg_id, ',' ORDER BY leg_seq) AS ids, count(flight_leg_id) AS flights
    FROM standing_legs
    GROUP BY ALL
)
SELECT
    trip_id,
    concat('[', string_agg(concat('[', ids, ']'), ',' ORDER BY duty_seq), ']') AS nested,
    concat('[', string_agg(ids, ',' ORDER BY duty_seq), ']') AS flat,
    sum(flights)::BIGINT AS flights
FROM duties
GROUP BY trip_id
