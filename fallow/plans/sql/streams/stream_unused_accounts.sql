-- uses: login_events, provisioning_events
SELECT *
FROM (
    SELECT event_id, email, happened_at AS provisioned_ts, happened_at + INTERVAL 720 HOURS AS deadline_ts
    FROM provisioning_events WHERE status_code = 200
) AS granted
WHERE deadline_ts < '2024-07-01'
    AND NOT EXISTS (FROM login_events WHERE actor = granted.email AND happened_at BETWEEN provisioned_ts AND deadline_ts)
