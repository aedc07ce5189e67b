-- uses: login_events, onboarding_date
SELECT email, first_login_ts, last_login_ts, onboarded_ts
FROM (
    SELECT email, min(happened_at) AS first_login_ts, max(happened_at) AS last_login_ts FROM login_events GROUP BY email
)
FULL JOIN onboarding_date USING (email)
