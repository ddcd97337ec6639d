-- uses: status_periods, status_home_category, base_zones
SELECT
    status_id, person_id, zone,
    timezone(zone, timezone('UTC', begin_utc)) AS begin_local,
    timezone(zone, timezone('UTC', end_utc)) AS end_local,
    end_local - to_minutes((minute(end_local) = 0)::INTEGER) AS shown_end_local
FROM status_periods
JOIN status_home_category USING (status_id, person_id)
JOIN base_zones ON base = category[1:3]
