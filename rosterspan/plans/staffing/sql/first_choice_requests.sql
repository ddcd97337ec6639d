-- The offers that equal both minima of their person and bid period.
SELECT DISTINCT *
FROM standby_request
WHERE request_type IN ('T', 'V')
WINDOW peers AS (PARTITION BY person_id, bid_period)
QUALIFY begin_local = min(begin_local) OVER peers AND preference_no = min(preference_no) OVER peers
