-- uses: worked_duties
-- The load can only peak where a duty begins or a day does.
WITH instants AS (
    SELECT begin_utc AS instant FROM worked_duties
    UNION
    SELECT unnest(generate_series(begin_utc::DATE, end_utc::DATE, INTERVAL 1 DAY)) FROM worked_duties
)
SELECT DISTINCT ON (utc_date) instant::DATE AS utc_date, count(*) AS peak, instant AS peak_utc
FROM instants JOIN worked_duties ON begin_utc <= instant AND instant < end_utc
GROUP BY instant
ORDER BY peak DESC, instant
