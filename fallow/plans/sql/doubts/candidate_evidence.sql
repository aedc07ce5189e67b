-- uses: inactive_candidates
SELECT
    user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY happened_at DESC, event_id) AS INTEGER) AS event_rank,
    event_id, happened_at AS event_time, service_name, action_name, status_code,
    CASE WHEN actor = email AND target = email THEN 'both' WHEN actor = email THEN 'actor' ELSE 'target' END
        AS involved_as
FROM inactive_candidates
JOIN (SELECT actor AS email, * FROM audit_rows UNION SELECT target, * FROM audit_rows) USING (email)
WHERE contains(email, '@')
QUALIFY event_rank <= 5
