-- uses: status_periods, period_coalesce
SELECT status_id, s.person_id, s.begin_utc, s.end_utc, r.begin_utc AS reserve_begin_utc, r.end_utc AS reserve_end_utc
FROM status_periods s
LEFT JOIN period_coalesce r
    ON r.person_id = s.person_id AND r.code = 'LC' AND r.begin_utc <= s.begin_utc AND s.end_utc <= r.end_utc
WHERE s.code = 'SC'
