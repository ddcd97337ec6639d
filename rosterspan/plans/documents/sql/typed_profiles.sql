-- Each person's profile, if it is one JSON object, and those of its members that have the right type.
SELECT
    person_id, profile, document, document IS NOT NULL AS readable,
    if(json_type(document, 'first_name') = 'VARCHAR', document ->> 'first_name', NULL) AS first_name,
    if(json_type(document, 'last_name') = 'VARCHAR', document ->> 'last_name', NULL) AS last_name,
    if(json_type(document, 'likes_cuisine') = 'BOOLEAN', (document ->> 'likes_cuisine') = 'true', NULL)
        AS likes_cuisine,
    if(json_type(document, 'displays') LIKE '%BIGINT', try_cast(document ->> 'displays' AS INTEGER), NULL) AS displays
FROM (
    SELECT *, if(json_type(try_cast(profile AS JSON)) = 'OBJECT', try_cast(profile AS JSON), NULL) AS document
    FROM person
)
