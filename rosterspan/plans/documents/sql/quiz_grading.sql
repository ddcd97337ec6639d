-- uses: typed_profiles
WITH answers AS (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1)::INTEGER AS attempt
    FROM (SELECT person_id, document, json_extract(document, '$.answers[*]') AS elements FROM typed_profiles)
    WHERE json_type(document, 'question') = 'VARCHAR' AND json_type(document, 'expected') = 'VARCHAR'
)
SELECT
    person_id, attempt, document ->> 'question' AS question,
    if(json_type(element) = 'VARCHAR', element ->> '$', NULL) AS answer,
    if(answer = (document ->> 'expected'), 'your answer is correct', 'your answer is incorrect') AS verdict
FROM answers
