-- uses: call_states, login_events, provisioning_events, protected
WITH views AS (
    SELECT
        call_id,
        hindsight,
        coalesce(
            (
                SELECT max(happened_at) FROM login_events
                WHERE actor = name AND event_date >= CAST(called_at AS DATE) - 100
                    AND (arrived_at <= called_at OR hindsight AND happened_at <= called_at)
            ),
            (
                SELECT min(happened_at) FROM provisioning_events
                WHERE target = name AND (arrived_at <= called_at OR hindsight AND happened_at <= called_at)
            ),
            (
                SELECT min(happened_at) FROM audit_rows
                WHERE of_accounts AND (arrived_at <= called_at OR hindsight AND happened_at <= called_at)
            )
        ) AS last_activity
    FROM (SELECT call_id, called_at, email AS name, unnest([false, true]) AS hindsight FROM call_states)
    WHERE name IS NOT NULL
)
SELECT
    call_id,
    user_id,
    email,
    called_at,
    effective_last_activity,
    CAST(CAST(called_at AS DATE) - CAST(effective_last_activity AS DATE) AS INTEGER) AS days_inactive,
    CAST(CAST(called_at AS DATE) - CAST(in_hindsight AS DATE) AS INTEGER) AS days_in_hindsight,
    CASE
        WHEN email IN (FROM protected) THEN 'safelisted'
        WHEN days_inactive IS NULL THEN 'unknown'
        WHEN days_inactive < 90 THEN 'premature'
        WHEN days_in_hindsight < 90 THEN 'overturned'
        ELSE 'justified'
    END AS verdict
FROM call_states
LEFT JOIN (SELECT call_id, last_activity AS effective_last_activity FROM views WHERE NOT hindsight) USING (call_id)
LEFT JOIN (SELECT call_id, last_activity AS in_hindsight FROM views WHERE hindsight) USING (call_id)
WHERE NOT requested_active
