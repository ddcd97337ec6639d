-- uses: open_slots, eligible_pairs
SELECT
    slot_id,
    (count(p.person_id) OVER (PARTITION BY slot_id ORDER BY seniority NULLS LAST, p.person_id))::INTEGER AS place,
    p.person_id, seniority,
    count(p.person_id) OVER (PARTITION BY slot_id) AS candidates
FROM open_slots LEFT JOIN eligible_pairs p USING (slot_id)
WHERE still_assigned = 0
QUALIFY place <= 3
