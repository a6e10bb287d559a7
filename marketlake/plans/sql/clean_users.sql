SELECT *
FROM (
    SELECT user_id, trim(name, ' ') AS name, lower(trim(email, ' ')) AS email
    FROM app_users
    WHERE user_id IS NOT NULL AND contains(email, '@')
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY name DESC, email DESC) = 1
