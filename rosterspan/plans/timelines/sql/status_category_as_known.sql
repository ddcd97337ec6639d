-- uses: status_periods
SELECT DISTINCT ON (status_id) status_id, s.person_id, category AS known_category, valid_from AS known_since
FROM status_periods s
LEFT JOIN person_category c
    ON c.person_id = s.person_id AND begin_utc::DATE BETWEEN effective_date AND expiry_date
    AND valid_from <= created_utc AND coalesce(valid_to > created_utc, true)
ORDER BY status_id, effective_date DESC, valid_from DESC, category
