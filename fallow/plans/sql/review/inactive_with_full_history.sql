-- uses: roster_build, last_login, onboarding_date, audit_floor, audit_delivery_ingest
WITH extra AS (
    FROM audit_delivery_ingest WHERE service_name = 'accounts' AND event_id NOT IN (SELECT event_id FROM audit_log)
),
signals AS (
    SELECT
        email,
        user_id,
        greatest(last_login_ts, (
            SELECT max(event_time) FROM extra
            WHERE lower(actor_email) = email AND contains(actor_email, '@')
                AND status_code = 200 AND event_date >= '2024-03-22'
                AND action_name IN (
                    'login', 'tokenLogin', 'samlLogin', 'oidcBrowserLogin', 'jwtLogin', 'mfaLogin', 'certLogin'
                )
        )) AS last_login_ts,
        least(onboarded_ts, (
            SELECT min(event_time) FROM extra
            WHERE lower(target_user_name) = email AND contains(target_user_name, '@')
                AND workspace_id = '0' AND action_name IN ('add', 'createUser')
        )) AS onboarded_ts,
        least((FROM audit_floor), (SELECT min(event_time) FROM extra)) AS floor_ts
    FROM roster_build LEFT JOIN last_login USING (email) LEFT JOIN onboarding_date USING (email)
)
SELECT
    * EXCLUDE floor_ts,
    last_login_ts IS NULL AS never_logged_in,
    coalesce(last_login_ts, onboarded_ts, floor_ts) AS effective_last_activity,
    CAST(DATE '2024-06-30' - CAST(effective_last_activity AS DATE) AS INTEGER) AS days_inactive
FROM signals
WHERE days_inactive >= 90
