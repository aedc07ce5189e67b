-- uses: inactive_candidates
SELECT
    user_id, email, days_inactive,
    max(happened_at) AS true_last_login_ts,
    CAST(DATE '2024-06-30' - max(happened_on) AS INTEGER) AS true_days_inactive,
    days_inactive - true_days_inactive AS overstated_days
FROM inactive_candidates JOIN login_events USING (email)
WHERE never_logged_in
GROUP BY user_id, email, days_inactive
