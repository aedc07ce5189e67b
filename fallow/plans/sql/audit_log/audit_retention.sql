-- uses: login_events, provisioning_events
SELECT
    email,
    min(happened_at) FILTER (expires AND adds) AS onboarded_ts,
    max(happened_at) FILTER (expires AND signs_in) AS last_login_ts,
    bool_and(expires) AS falls_to_floor
FROM (SELECT *, event_date < '2023-10-01' AS expires FROM (FROM login_events UNION ALL BY NAME FROM provisioning_events))
GROUP BY email
HAVING bool_or(expires)
