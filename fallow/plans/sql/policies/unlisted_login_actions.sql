-- uses: account_standing
WITH uses AS (
    SELECT action_name, actor AS email, max(happened_at) AS used_at FROM audit_rows
    WHERE of_accounts AND status_code = 200 AND contains(actor, '@') AND event_date >= '2024-03-22'
    GROUP BY ALL
),
retried AS (
    SELECT *, DATE '2024-06-30' - CAST(greatest(last_login_ts, used_at) AS DATE) AS days_if_counted
    FROM uses LEFT JOIN account_standing USING (email)
)
SELECT
    action_name,
    count(DISTINCT email) AS users,
    count(user_id) FILTER (days_inactive >= 90 AND days_if_counted < 90) AS cleared,
    count(user_id) FILTER (days_inactive < 90 AND days_if_counted >= 90) AS newly_flagged
FROM (SELECT DISTINCT action_name FROM audit_rows WHERE of_accounts AND NOT signs_in)
LEFT JOIN retried USING (action_name)
GROUP BY action_name
