-- Each leg's latest version, unless that was closed.
SELECT * FROM (SELECT DISTINCT ON (trip_id, duty_seq, leg_seq) * FROM trip_leg ORDER BY valid_from DESC)
WHERE valid_to IS NULL
