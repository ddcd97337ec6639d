-- The time zone of each crew base.
SELECT unnest(bases) AS base, zone
FROM (VALUES
    (['ATL', 'NYC', 'DTW', 'BOS'], 'America/New_York'),
    (['MSP'], 'America/Chicago'),
    (['SLC'], 'America/Denver'),
    (['SEA', 'LAX'], 'America/Los_Angeles')
) AS zones (bases, zone)
