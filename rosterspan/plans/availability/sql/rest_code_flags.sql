-- uses: coded_activities
SELECT c.*, (SELECT count(*) FROM activity_status s WHERE s.code_id = c.code_id) AS status_rows
FROM coded_activities c
