-- A compacted version begins where no version of equal content leads in.
WITH spans AS (
    SELECT DISTINCT
        struct_pack(*COLUMNS(* EXCLUDE (valid_from, valid_to))) AS content,
        valid_from AS b, coalesce(valid_to, 'infinity') AS e
    FROM activity_status
    WHERE b < e
),
begins AS (
    SELECT content, b FROM spans x
    WHERE NOT EXISTS (FROM spans y WHERE y.content IS NOT DISTINCT FROM x.content AND y.b < x.b AND x.b <= y.e)
),
labelled AS (
    SELECT s.*, max(begins.b) AS valid_from
    FROM spans s JOIN begins ON begins.content IS NOT DISTINCT FROM s.content AND begins.b <= s.b
    GROUP BY ALL
)
SELECT content.*, valid_from, valid_to, versions
FROM (
    SELECT content, valid_from, nullif(max(e), 'infinity') AS valid_to, count(*) AS versions FROM labelled GROUP BY ALL
)
