-- uses: published_cells
WITH kept AS (
    SELECT
        result,
        [
            cell FOR cell IN cells
            IF result <> 'availability' OR cell.name NOT IN ('expire_count', 'guarantee_minutes', 'standby_remaining')
        ] AS shown
    FROM published_cells
)
SELECT
    result AS feed,
    array_to_string([cell.name FOR cell IN shown], '|') AS header,
    array_to_string([
        CASE
            WHEN cell.text IS NULL OR cell.text IN ('None', 'NaT', 'NaN') THEN ''
            WHEN cell.name = 'seat' AND cell.text = 'CA' THEN 'A'
            WHEN cell.name = 'seat' AND cell.text = 'FO' THEN 'B'
            ELSE cell.text
        END
        FOR cell IN shown
    ], '|') AS record
FROM kept
