-- uses: login_events, onboarding_date
WITH member_months AS (
    SELECT email, cohort, unnest(generate_series(cohort, DATE '2024-06-01', INTERVAL 1 MONTH)) AS month
    FROM (SELECT email, CAST(date_trunc('month', onboarded_ts) AS DATE) AS cohort FROM onboarding_date)
)
SELECT
    cohort,
    CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
    count(*) AS cohort_size,
    count(seen.email) AS active_users,
    active_users / cohort_size AS active_share
FROM member_months
LEFT JOIN (SELECT DISTINCT email, date_trunc('month', happened_at) AS month FROM login_events) AS seen
    USING (email, month)
GROUP BY cohort, month
