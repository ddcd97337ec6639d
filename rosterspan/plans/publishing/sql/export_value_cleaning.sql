-- The events table under the cell rules of the feeds.
SELECT
    event_id,
    strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts,
    user_id,
    if(event_type NOT IN ('None', 'NaT', 'NaN'), event_type, '') AS event_type,
    try_cast(trunc(value) AS BIGINT) AS value,
    if(props NOT IN ('None', 'NaT', 'NaN'), props, '') AS props
FROM events
