-- uses: run_parameters, published_cells
SELECT
    CASE result
        WHEN 'availability' THEN 'Standby Availability'
        WHEN 'preferences' THEN 'Standby Preferences'
        WHEN 'slots' THEN 'Standby Open Time'
    END AS title,
    (SELECT strftime(as_of, '%Y-%m-%d %H:%M:%S') FROM run_parameters) AS last_modified,
    len(cells)::INTEGER AS label_count,
    array_to_string([coalesce(cell.text, 'null') FOR cell IN cells], '|') AS record
FROM published_cells
