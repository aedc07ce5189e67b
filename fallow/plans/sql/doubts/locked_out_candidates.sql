-- uses: inactive_candidates
WITH refusals AS (
    SELECT DISTINCT user_id, email, days_inactive, event_id, happened_at, source_ip_address, status_code
    FROM inactive_candidates JOIN audit_rows ON actor = email
    WHERE of_accounts AND signs_in AND contains(email, '@') AND status_code <> 200 AND event_date >= '2024-03-22'
        AND coalesce(happened_at > last_login_ts, true)
)
SELECT
    user_id, email, days_inactive,
    count(*) AS failures,
    min(happened_at) AS first_failure_ts,
    max(happened_at) AS last_failure_ts,
    count(DISTINCT source_ip_address) AS addresses,
    first(status_code ORDER BY frequency DESC, status_code) AS top_status
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, status_code) AS frequency FROM refusals)
GROUP BY ALL
