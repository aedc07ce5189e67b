-- uses: login_events, provisioning_events, protected
WITH standings AS (
    SELECT *, CAST(day - CAST(last_activity AS DATE) AS INTEGER) AS days_inactive
    FROM (
        SELECT
            id AS user_id,
            lower(user_name) AS name,
            snapshot_date AS day,
            coalesce(
                (
                    SELECT max(happened_at) FROM login_events
                    WHERE actor = lower(user_name) AND arrived_at < snapshot_date + 1 AND event_date >= snapshot_date - 100
                ),
                (
                    SELECT min(happened_at) FROM provisioning_events
                    WHERE target = lower(user_name) AND arrived_at < snapshot_date + 1
                ),
                (SELECT min(happened_at) FROM audit_rows WHERE of_accounts AND arrived_at < snapshot_date + 1)
            ) AS last_activity
        FROM roster_snapshots
        WHERE active AND user_name IS NOT NULL
    )
)
SELECT
    user_id,
    name AS email,
    day AS disabled_on,
    last_activity AS effective_last_activity,
    days_inactive,
    (
        SELECT min(later.day) FROM standings AS later
        WHERE later.user_id = first.user_id AND later.day > first.day AND coalesce(later.days_inactive < 90, true)
    ) AS cleared_on
FROM standings AS first
WHERE days_inactive >= 90 AND name NOT IN (FROM protected)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY day) = 1
