-- uses: call_states, login_events
SELECT
    call_id, user_id, email, called_at,
    count(*) AS logins,
    count(DISTINCT workspace_id) AS workspaces,
    min(happened_at) AS first_login_ts,
    max(happened_at) AS last_login_ts
FROM (
    SELECT *, lead(called_at) OVER (PARTITION BY user_id ORDER BY called_at, call_id) AS next_call FROM call_states
)
JOIN login_events USING (email)
WHERE NOT requested_active AND NOT active AND happened_at > called_at AND coalesce(happened_at <= next_call, true)
GROUP BY ALL
