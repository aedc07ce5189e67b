-- uses: audit_rows
SELECT
    date_trunc('hour', happened_at) AS hour_start,
    action_name,
    CASE WHEN signs_in THEN 'login' WHEN adds THEN 'provisioning' ELSE 'unlisted' END AS kind,
    count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (status_code <> 200) AS failures
FROM audit_rows
WHERE of_accounts
GROUP BY ALL
