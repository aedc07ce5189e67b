-- uses: login_events, roster_build
SELECT
    email,
    CASE
        WHEN email IN (SELECT lower(user_name) FROM user_export WHERE NOT active) THEN 'deactivated'
        WHEN email IN (SELECT lower(user_name) FROM user_export WHERE active IS NULL) THEN 'undecided'
        ELSE 'unlisted'
    END AS directory_state,
    count(*) AS logins,
    min(happened_at) AS first_login_ts,
    max(happened_at) AS last_login_ts
FROM login_events ANTI JOIN roster_build USING (email)
WHERE in_lookback
GROUP BY email
