-- uses: worked_legs
-- Each person's smallest known id is handed along the links until nothing improves.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT bid_period, a.person_id, b.person_id AS peer
    FROM worked_legs a JOIN worked_legs b USING (bid_period, flight_leg_id)
),
reached (bid_period, person_id, group_id) USING KEY (bid_period, person_id) AS (
    SELECT DISTINCT bid_period, person_id, person_id FROM worked_legs
    UNION ALL
    SELECT l.bid_period, l.peer, min(r.group_id)
    FROM reached r
    JOIN links l ON l.bid_period = r.bid_period AND l.person_id = r.person_id
    JOIN recurring.reached known ON known.bid_period = l.bid_period AND known.person_id = l.peer
    WHERE r.group_id < known.group_id
    GROUP BY l.bid_period, l.peer
)
SELECT *, count(*) OVER (PARTITION BY bid_period, group_id) AS group_size FROM reached
