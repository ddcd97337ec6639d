-- Each duty's latest version, unless that was closed.
SELECT * FROM (SELECT DISTINCT ON (trip_id, duty_seq) * FROM trip_duty ORDER BY valid_from DESC)
WHERE valid_to IS NULL
