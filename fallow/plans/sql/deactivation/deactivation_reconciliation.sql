-- uses: audit_rows, call_states
WITH audited AS (
    SELECT DISTINCT event_id, target AS email, happened_at
    FROM audit_rows
    WHERE of_accounts AND action_name = 'deactivateUser' AND status_code = 200
),
matches AS (
    SELECT event_id, call_id
    FROM audited JOIN call_states USING (email)
    WHERE NOT requested_active AND happened_at BETWEEN called_at - INTERVAL 1 HOUR AND called_at + INTERVAL 1 HOUR
)
SELECT 'outside_process' AS finding, event_id AS record_id, email, happened_at AS happened_ts
FROM audited
WHERE event_id NOT IN (SELECT event_id FROM matches)
UNION ALL
SELECT 'not_audited', CAST(call_id AS VARCHAR), email, called_at
FROM call_states
WHERE NOT requested_active AND NOT active AND call_id NOT IN (SELECT call_id FROM matches)
