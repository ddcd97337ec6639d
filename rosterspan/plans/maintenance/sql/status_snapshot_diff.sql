-- Each status's latest visible version at two instants, side by side.
WITH sides AS (
    SELECT DISTINCT ON (side, status_id) *
    FROM (VALUES ('old', TIMESTAMP '2024-01-14 16:00:00'), ('new', TIMESTAMP '2024-01-15 16:00:00')) AS s (side, as_of)
    JOIN activity_status ON valid_from <= as_of AND coalesce(valid_to > as_of, true)
    ORDER BY valid_from DESC
)
SELECT
    status_id,
    coalesce(n.person_id, o.person_id) AS person_id,
    CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE change WHEN 'changed' THEN concat_ws(
        ',',
        if(o.person_id IS DISTINCT FROM n.person_id, 'person_id', NULL),
        if(o.code_id IS DISTINCT FROM n.code_id, 'code_id', NULL),
        if(o.bid_period IS DISTINCT FROM n.bid_period, 'bid_period', NULL),
        if(o.role IS DISTINCT FROM n.role, 'role', NULL),
        if(o.active IS DISTINCT FROM n.active, 'active', NULL),
        if(o.begin_utc IS DISTINCT FROM n.begin_utc, 'begin_utc', NULL),
        if(o.end_utc IS DISTINCT FROM n.end_utc, 'end_utc', NULL)
    ) END AS changed_columns
FROM (FROM sides WHERE side = 'old') o FULL JOIN (FROM sides WHERE side = 'new') n USING (status_id)
WHERE changed_columns IS DISTINCT FROM ''
