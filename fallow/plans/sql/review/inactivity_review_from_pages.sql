-- uses: roster_from_pages, last_login, onboarding_date, audit_floor, protected
SELECT * FROM (
    SELECT
        email,
        user_id,
        coalesce(last_login_ts, onboarded_ts, floor_ts) AS effective_last_activity,
        CAST(DATE '2024-06-30' - CAST(effective_last_activity AS DATE) AS INTEGER) AS days_inactive,
        CASE
            WHEN last_login_ts IS NOT NULL THEN 'login' WHEN onboarded_ts IS NOT NULL THEN 'onboarding' ELSE 'floor'
        END AS basis,
        CASE WHEN email IN (FROM protected) THEN 'safelisted' ELSE 'would_disable' END AS outcome
    FROM (SELECT *, (FROM audit_floor) AS floor_ts FROM roster_from_pages)
    LEFT JOIN last_login USING (email)
    LEFT JOIN onboarding_date USING (email)
)
WHERE days_inactive >= 90
