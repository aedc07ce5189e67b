-- uses: inactive_candidates
SELECT
    user_id, email, onboarded_ts, days_inactive,
    (
        SELECT max(happened_at) FROM audit_rows
        WHERE of_accounts AND action_name = 'delete' AND status_code = 200
            AND target = email AND happened_at < reprovisioned_ts
    ) AS removed_ts,
    reprovisioned_ts,
    CAST(DATE '2024-06-30' - CAST(reprovisioned_ts AS DATE) AS INTEGER) AS days_since_reprovisioned
FROM inactive_candidates
JOIN (
    SELECT email, max(happened_at) AS reprovisioned_ts FROM provisioning_events
    WHERE status_code = 200 AND happened_at >= '2024-04-02' GROUP BY email
) USING (email)
