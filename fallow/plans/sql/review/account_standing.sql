-- uses: roster_build, last_login, onboarding_date, audit_floor
SELECT
    * EXCLUDE floor_ts,
    last_login_ts IS NULL AS never_logged_in,
    coalesce(last_login_ts, onboarded_ts, floor_ts) AS effective_last_activity,
    CAST(DATE '2024-06-30' - CAST(effective_last_activity AS DATE) AS INTEGER) AS days_inactive
FROM (SELECT *, (FROM audit_floor) AS floor_ts FROM roster_build)
LEFT JOIN last_login USING (email)
LEFT JOIN onboarding_date USING (email)
