-- uses: reserve_windows, base_zones
SELECT
    *,
    timezone(zone, timezone('UTC', begin_utc)) AS local_begin,
    timezone(zone, timezone('UTC', end_utc)) AS local_end,
    date_sub('second', begin_utc, end_utc) AS seconds
FROM reserve_windows LEFT JOIN base_zones USING (base)
