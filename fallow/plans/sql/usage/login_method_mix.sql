-- uses: login_events
WITH monthly_users AS (
    SELECT CAST(date_trunc('month', happened_on) AS DATE) AS month, actor, count(DISTINCT action_name) AS methods
    FROM login_events GROUP BY ALL
),
tries AS (
    SELECT DISTINCT *, CAST(date_trunc('month', happened_on) AS DATE) AS month
    FROM audit_rows WHERE of_accounts AND signs_in AND contains(actor, '@')
)
SELECT
    month,
    action_name,
    count(*) AS attempts,
    count(*) FILTER (status_code = 200) AS successes,
    count(*) FILTER (status_code <> 200) AS failures,
    count(DISTINCT actor) FILTER (status_code = 200) AS users,
    count(DISTINCT actor) FILTER (status_code = 200 AND methods = 1) AS sole_users,
    users / any_value(all_users) AS user_share
FROM tries
LEFT JOIN monthly_users USING (month, actor)
LEFT JOIN (SELECT month, count(*) AS all_users FROM monthly_users GROUP BY month) USING (month)
GROUP BY month, action_name
