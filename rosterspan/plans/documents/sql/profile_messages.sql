-- uses: typed_profiles
SELECT
    person_id,
    format(
        '{} {} {} Chinese food and uses {} displays for coding.',
        first_name, last_name, if(likes_cuisine, 'likes', 'doesn''t like'), displays::BIGINT + 1
    ) AS message
FROM typed_profiles
