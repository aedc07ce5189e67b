-- The stream holds rows, so an event counts if its row arrived after the list was made.
-- uses: previous_candidates
SELECT
    user_id, email, days_inactive,
    count(*) AS logins,
    min(happened_at) AS first_login_ts,
    max(happened_at) AS last_login_ts
FROM previous_candidates JOIN login_events USING (email)
WHERE arrived_at >= '2024-06-01' AND happened_at >= '2024-03-03'
GROUP BY ALL
