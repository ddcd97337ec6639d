-- uses: standing_duties, standing_legs
SELECT person_id, trip_id, duty_seq, bid_period, flight_leg_id, sched_report_utc, actual_release_utc
FROM standing_legs l
JOIN standing_duties USING (trip_id, duty_seq)
JOIN (SELECT DISTINCT ON (trip_id) * FROM trip ORDER BY valid_from DESC) t USING (trip_id)
WHERE t.valid_to IS NULL AND person_id IS NOT NULL
    AND upper(rtrim(l.action, ' ')) <> 'DELETE' AND upper(rtrim(t.action, ' ')) <> 'DELETE'
