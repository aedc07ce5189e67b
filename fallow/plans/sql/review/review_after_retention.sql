-- uses: roster_build, login_events, provisioning_events
SELECT
    email,
    user_id,
    last_login_ts,
    onboarded_ts,
    coalesce(last_login_ts, onboarded_ts, floor_ts) AS effective_last_activity,
    CAST(DATE '2024-07-31' - CAST(effective_last_activity AS DATE) AS INTEGER) AS days_inactive,
    saved_login_ts,
    CAST(DATE '2024-07-31' - CAST(coalesce(last_login_ts, surviving_ts, floor_ts) AS DATE) AS INTEGER)
        AS days_without_evidence
FROM (
    SELECT *, (SELECT min(happened_at) FROM audit_rows WHERE of_accounts AND event_date >= '2023-08-01') AS floor_ts
    FROM roster_build
)
LEFT JOIN (
    SELECT
        email,
        max(happened_at) FILTER (event_date >= '2024-04-22') AS last_login_ts,
        max(happened_at) FILTER (event_date < '2023-08-01') AS saved_login_ts
    FROM login_events GROUP BY email
) USING (email)
LEFT JOIN (
    SELECT email, min(happened_at) AS onboarded_ts, min(happened_at) FILTER (event_date >= '2023-08-01') AS surviving_ts
    FROM provisioning_events GROUP BY email
) USING (email)
WHERE days_inactive >= 90
