-- uses: login_events
SELECT email, max(happened_at) AS last_login_ts FROM login_events WHERE in_lookback GROUP BY email
