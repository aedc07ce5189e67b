-- uses: login_events, provisioning_events
WITH days AS (
    SELECT
        as_of,
        (SELECT max(snapshot_date) FROM roster_snapshots WHERE snapshot_date <= as_of) AS snapshot_date,
        (SELECT min(happened_on) FROM audit_rows WHERE of_accounts AND event_date <= as_of) AS floor_day
    FROM (SELECT DATE '2024-01-01' + CAST(range AS INTEGER) AS as_of FROM range(182))
),
signals AS (
    SELECT
        as_of, id, floor_day,
        (
            SELECT max(happened_on) FROM login_events
            WHERE email = lower(user_name) AND event_date BETWEEN as_of - 100 AND as_of
        ) AS login_day,
        (SELECT min(happened_on) FROM provisioning_events WHERE email = lower(user_name) AND event_date <= as_of)
            AS onboarding_day
    FROM days LEFT JOIN (FROM roster_snapshots WHERE active AND user_name IS NOT NULL) USING (snapshot_date)
)
SELECT
    as_of,
    count(id) AS roster_size,
    count(id) FILTER (as_of - coalesce(login_day, onboarding_day, floor_day) >= 90) AS flagged,
    count(id) FILTER (as_of - login_day >= 90) AS by_login,
    count(id) FILTER (login_day IS NULL AND as_of - onboarding_day >= 90) AS by_onboarding,
    count(id) FILTER (login_day IS NULL AND onboarding_day IS NULL AND as_of - floor_day >= 90) AS by_floor
FROM signals
GROUP BY as_of
