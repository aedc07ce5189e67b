-- uses: inactive_candidates
SELECT
    user_id, email, days_inactive,
    count(DISTINCT event_id) AS events,
    max(happened_at) AS last_seen_ts,
    array_to_string(list_sort(list(DISTINCT service_name || '/' || action_name)), ',') AS actions,
    bool_and(of_accounts AND action_name = 'oidcTokenAuthorization') AS api_only
FROM inactive_candidates JOIN audit_rows ON actor = email
WHERE contains(email, '@') AND status_code = 200 AND happened_at >= '2024-04-02'
GROUP BY user_id, email, days_inactive
