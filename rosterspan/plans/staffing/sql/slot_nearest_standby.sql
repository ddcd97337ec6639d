-- uses: standby_versions
SELECT DISTINCT ON (slot_id)
    slot_id, count(DISTINCT status_id) OVER (PARTITION BY slot_id) AS matches, status_id,
    s.begin_local AS status_begin_local
FROM standby_slot t
LEFT JOIN standby_versions s ON s.person_id = t.person_id AND s.valid_to IS NULL
    AND s.begin_local BETWEEN t.begin_local - to_hours(2) AND t.end_local + to_hours(2)
ORDER BY abs(epoch_us(s.begin_local) - epoch_us(t.begin_local)), s.begin_local, status_id
