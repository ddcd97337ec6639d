-- uses: run_parameters, base_zones
SELECT
    person_id, category[1:3] AS base, category[4:6] AS fleet, category[7:8] AS seat,
    z.zone, effective_date, expiry_date
FROM person_category
JOIN run_parameters ON valid_from <= as_of AND coalesce(valid_to > as_of, true)
LEFT JOIN base_zones z ON z.base = category[1:3]
WHERE target_day BETWEEN effective_date AND expiry_date
QUALIFY rank() OVER (PARTITION BY person_id ORDER BY effective_date DESC, valid_from DESC) = 1
