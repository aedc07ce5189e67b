-- uses: inactive_candidates
SELECT
    user_id, workspace_id, email,
    max(happened_at) AS last_login_ts,
    count(*) AS logins,
    CAST(DATE '2024-06-30' - max(happened_on) AS INTEGER) AS days_inactive
FROM (FROM roster_build ANTI JOIN inactive_candidates USING (user_id)) JOIN login_events USING (email)
WHERE workspace_id <> '0'
GROUP BY user_id, workspace_id, email
HAVING days_inactive >= 90
