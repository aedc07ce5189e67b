-- The candidate list as it was made at the end of May.
-- uses: login_events, provisioning_events
SELECT user_id, email, CAST(DATE '2024-05-31' - CAST(last_activity AS DATE) AS INTEGER) AS days_inactive
FROM (
    SELECT
        id AS user_id,
        lower(user_name) AS email,
        coalesce(
            (
                SELECT max(happened_at) FROM login_events
                WHERE actor = lower(user_name) AND arrived_at < '2024-06-01' AND event_date >= '2024-02-21'
            ),
            (
                SELECT min(happened_at) FROM provisioning_events
                WHERE target = lower(user_name) AND arrived_at < '2024-06-01'
            ),
            (SELECT min(happened_at) FROM audit_rows WHERE of_accounts AND arrived_at < '2024-06-01')
        ) AS last_activity
    FROM roster_snapshots
    WHERE snapshot_date = '2024-05-31' AND active AND user_name IS NOT NULL
)
WHERE days_inactive >= 90
