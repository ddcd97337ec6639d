-- Every version of an active pilot standby, with codes compared as stored.
SELECT s.* FROM activity_status s JOIN activity_code USING (code_id) WHERE active = 'Y' AND role = 'P' AND code = 'SC'
