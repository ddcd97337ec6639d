-- uses: period_subtract
WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', begin_utc), end_utc, INTERVAL 1 HOUR)) AS hour_utc FROM period_subtract
),
placed AS (
    SELECT DISTINCT ON (h.person_id, hour_utc) category, hour_utc
    FROM hours h
    LEFT JOIN person_category c
        ON c.person_id = h.person_id AND valid_to IS NULL AND hour_utc::DATE BETWEEN effective_date AND expiry_date
    WHERE hour_utc >= begin_utc
    ORDER BY effective_date DESC, valid_from DESC, category
)
SELECT category, hour_utc, count(*) AS people FROM placed GROUP BY ALL
