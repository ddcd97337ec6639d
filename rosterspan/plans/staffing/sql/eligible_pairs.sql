-- uses: quota_remaining, open_slots
-- Every unassigned slot with every pilot who could take it.
SELECT DISTINCT
    slot_id, q.person_id,
    (SELECT min(seniority) FROM quota_remaining other WHERE other.person_id = q.person_id) AS seniority
FROM open_slots s JOIN quota_remaining q USING (base, fleet, seat)
WHERE still_assigned = 0 AND violation_30_168 = 0 AND standby_remaining > 0
    AND q.begin_local <= s.begin_local AND s.begin_local < s.end_local AND s.end_local <= q.end_local
