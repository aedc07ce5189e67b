-- uses: roster_build, last_login, onboarding_date, audit_floor
SELECT
    email, user_id, last_login_ts, onboarded_ts, hr_start_date,
    CASE
        WHEN last_login_ts IS NOT NULL THEN 'login'
        WHEN onboarded_ts IS NOT NULL THEN 'onboarding'
        WHEN hr_start_date IS NOT NULL THEN 'hr'
        ELSE 'floor'
    END AS basis,
    coalesce(last_login_ts, onboarded_ts, CAST(hr_start_date AS TIMESTAMP), floor_ts) AS effective_last_activity,
    CAST(DATE '2024-06-30' - CAST(effective_last_activity AS DATE) AS INTEGER) AS days_inactive
FROM (SELECT *, (FROM audit_floor) AS floor_ts FROM roster_build)
LEFT JOIN last_login USING (email)
LEFT JOIN onboarding_date USING (email)
LEFT JOIN (
    SELECT lower(work_email) AS email, max(start_date) AS hr_start_date FROM hr_records GROUP BY ALL
) USING (email)
WHERE days_inactive >= 90
