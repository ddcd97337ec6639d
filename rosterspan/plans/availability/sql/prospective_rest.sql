-- uses: rest_pieces
WITH block_begins AS (
    SELECT DISTINCT person_id, begin_utc AS block
    FROM rest_pieces x
    WHERE NOT EXISTS (
        FROM rest_pieces y WHERE y.person_id = x.person_id AND y.begin_utc < x.begin_utc AND x.begin_utc <= y.end_utc
    )
),
pieces AS (
    SELECT p.*, block FROM rest_pieces p ASOF JOIN block_begins b ON p.person_id = b.person_id AND p.begin_utc >= block
),
members AS (
    SELECT
        person_id, member.begin_utc, member.end_utc,
        max(member.created_utc) OVER (PARTITION BY person_id, anchor.begin_utc, anchor.end_utc) AS stamp
    FROM pieces anchor JOIN pieces member USING (person_id, block)
    WHERE member.created_utc < anchor.begin_utc AND anchor.created_utc < member.begin_utc
        AND member.begin_utc >= anchor.begin_utc
),
steps AS (
    SELECT person_id, stamp, instant, sum(step) AS step
    FROM (SELECT *, unnest([begin_utc, end_utc]) AS instant, unnest([1, -1]) AS step FROM members)
    GROUP BY ALL
),
turns AS (
    SELECT *, sum(step) OVER (PARTITION BY person_id, stamp ORDER BY instant) AS depth
    FROM steps
    QUALIFY depth IN (0, step)
),
stretches AS (
    SELECT
        person_id, stamp, instant AS begin_utc,
        lead(instant) OVER (PARTITION BY person_id, stamp ORDER BY instant) AS end_utc
    FROM turns
    QUALIFY depth > 0
)
SELECT
    person_id, begin_utc, end_utc, max(stamp) AS created_utc,
    date_sub('hour', begin_utc, end_utc) AS rest_hours,
    if(rest_hours >= 30, begin_utc + to_hours(30), NULL) AS valid_begin_utc,
    if(rest_hours >= 30, end_utc + to_hours(138), NULL) AS valid_end_utc
FROM stretches x
WHERE NOT EXISTS (
    FROM stretches y
    WHERE y.person_id = x.person_id AND y.begin_utc <= x.begin_utc AND x.end_utc <= y.end_utc
        AND y.end_utc - y.begin_utc > x.end_utc - x.begin_utc
)
GROUP BY person_id, begin_utc, end_utc
