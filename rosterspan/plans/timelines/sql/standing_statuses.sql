-- Each status's latest version, unless that was closed.
SELECT * FROM (SELECT DISTINCT ON (status_id) * FROM activity_status ORDER BY status_id, valid_from DESC)
WHERE valid_to IS NULL
