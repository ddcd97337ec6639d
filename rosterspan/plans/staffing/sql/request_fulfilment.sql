-- Each distinct valid offer, met if a live slot of its person begins within it.
WITH offers AS (
    SELECT
        *,
        EXISTS (
            FROM standby_slot s
            WHERE s.person_id = r.person_id AND coalesce(history_type NOT IN ('E', 'D'), true)
                AND s.begin_local BETWEEN r.begin_local AND r.end_local
        ) AS met
    FROM (SELECT DISTINCT * FROM standby_request WHERE request_type IN ('T', 'V') AND begin_local < end_local) r
)
SELECT
    bid_period, if(request_type = 'V', 'if_needed', 'yellow_slip') AS preference_type,
    count(*) AS requests, count(DISTINCT person_id) AS people, count(*) FILTER (met) AS fulfilled,
    fulfilled / requests AS fulfilled_share
FROM offers
GROUP BY bid_period, request_type
