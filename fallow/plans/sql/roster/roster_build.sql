SELECT lower(user_name) AS email, id AS user_id FROM user_export WHERE active AND user_name IS NOT NULL
