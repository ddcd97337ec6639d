-- uses: status_periods
SELECT DISTINCT ON (status_id) status_id, s.person_id, category, effective_date
FROM status_periods s
LEFT JOIN person_category c
    ON c.person_id = s.person_id AND valid_to IS NULL AND begin_utc::DATE BETWEEN effective_date AND expiry_date
ORDER BY status_id, effective_date DESC, valid_from DESC, category
