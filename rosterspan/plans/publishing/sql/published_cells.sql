-- uses: quota_remaining, standby_preferences, open_slots
-- Every published row as a list of its cells' column names, types and texts.
WITH results AS (
    SELECT 'availability' AS result, to_json(r) AS record FROM quota_remaining r
    UNION ALL SELECT 'preferences', to_json(r) FROM standby_preferences r
    UNION ALL SELECT 'slots', to_json(r) FROM open_slots r
)
SELECT
    result,
    [
        {name: name, text: if(regexp_matches(name, '_(utc|local|as_of)$'), (record ->> name)[1:19], record ->> name)}
        FOR name IN json_keys(record)
    ] AS cells
FROM results
