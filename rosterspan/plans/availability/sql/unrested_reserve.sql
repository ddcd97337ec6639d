-- uses: reserve_windows, prospective_rest
WITH bounds AS (
    SELECT person_id, unnest([begin_utc, end_utc]) AS instant FROM reserve_windows
    UNION
    SELECT person_id, unnest([valid_begin_utc, valid_end_utc]) FROM prospective_rest WHERE rest_hours >= 30
),
judged AS (
    SELECT
        *,
        EXISTS (
            FROM reserve_windows w WHERE w.person_id = b.person_id AND begin_utc <= instant AND instant < end_utc
        ) AND NOT EXISTS (
            FROM prospective_rest r
            WHERE r.person_id = b.person_id AND valid_begin_utc <= instant AND instant < valid_end_utc
        ) AS unrested
    FROM bounds b
),
changes AS (
    SELECT * FROM judged QUALIFY unrested <> lag(unrested, 1, false) OVER (PARTITION BY person_id ORDER BY instant)
)
SELECT
    person_id, instant AS begin_utc, lead(instant) OVER (PARTITION BY person_id ORDER BY instant) AS end_utc,
    date_sub('second', begin_utc, end_utc) AS seconds
FROM changes
QUALIFY unrested
