-- uses: roster_total_check, last_login, onboarding_date, audit_floor, protected
WITH standings AS (
    SELECT
        user_id,
        coalesce(fetched_email, stored_email) AS email,
        CASE
            WHEN fetched_email IS NOT NULL THEN 'listed'
            WHEN user_id IN (SELECT user_id FROM page_entries) THEN 'not_active'
            WHEN fetch_complete THEN 'removed'
            ELSE 'unverified'
        END AS standing,
        fetch_complete
    FROM (
        SELECT *, (SELECT coalesce(bool_and(complete), false) FROM roster_total_check) AS fetch_complete
        FROM (
            SELECT id AS user_id, lower(user_name) AS stored_email FROM roster_snapshots
            WHERE active AND user_name IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM roster_snapshots)
        )
        FULL JOIN (
            SELECT user_id, email AS fetched_email FROM page_entries WHERE active AND user_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY page_id DESC, email) = 1
        ) USING (user_id)
    )
),
flagged AS (
    SELECT
        user_id,
        CAST(DATE '2024-06-30' - CAST(coalesce(last_login_ts, onboarded_ts, floor_ts) AS DATE) AS INTEGER)
            AS days_inactive,
        CASE
            WHEN email IN (FROM protected) THEN 'safelisted'
            WHEN standing = 'unverified' THEN 'held'
            ELSE 'would_disable'
        END AS outcome
    FROM (SELECT *, (FROM audit_floor) AS floor_ts FROM standings WHERE standing IN ('listed', 'unverified'))
    LEFT JOIN last_login USING (email)
    LEFT JOIN onboarding_date USING (email)
    WHERE days_inactive >= 90
)
SELECT * FROM standings LEFT JOIN flagged USING (user_id)
