-- uses: roster_build, login_events, onboarding_date, audit_floor
SELECT
    email, user_id, last_login_ts, onboarded_ts,
    last_login_ts IS NULL AS never_logged_in,
    coalesce(last_login_ts, onboarded_ts, floor_ts) AS effective_last_activity,
    CAST(DATE '2024-06-30' - CAST(effective_last_activity AS DATE) AS INTEGER) AS days_inactive,
    last_token_ts
FROM (SELECT *, (FROM audit_floor) AS floor_ts FROM roster_build)
LEFT JOIN onboarding_date USING (email)
LEFT JOIN (
    SELECT
        email,
        max(happened_at) FILTER (action_name <> 'tokenLogin') AS last_login_ts,
        max(happened_at) FILTER (action_name = 'tokenLogin') AS last_token_ts
    FROM login_events WHERE in_lookback GROUP BY email
) USING (email)
WHERE days_inactive >= 90
