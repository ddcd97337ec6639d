-- uses: quota_remaining
SELECT
    person_id, count(*) AS listed_rows,
    count(DISTINCT [base, fleet, seat]) AS categories,
    count(DISTINCT [seniority]) AS seniority_numbers,
    count(DISTINCT [standby_count, standby_allowed, pickup_limit_minutes, guarantee_minutes]) AS quotas
FROM quota_remaining
GROUP BY person_id
HAVING count(*) > 1
