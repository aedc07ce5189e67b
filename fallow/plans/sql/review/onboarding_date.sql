-- uses: provisioning_events
SELECT email, min(happened_at) AS onboarded_ts FROM provisioning_events GROUP BY email
