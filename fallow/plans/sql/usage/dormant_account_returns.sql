-- uses: login_events
SELECT
    event_id, email, action_name,
    happened_at AS returned_ts,
    lag(happened_at) OVER own AS previous_login_ts,
    CAST(happened_on - lag(happened_on) OVER own AS INTEGER) AS silent_days,
    CASE WHEN source_ip_address IS NOT NULL THEN row_number() OVER from_there = 1 END AS new_address
FROM login_events
WINDOW
    own AS (PARTITION BY email ORDER BY happened_at, event_id),
    from_there AS (PARTITION BY email, source_ip_address ORDER BY happened_at, event_id)
QUALIFY silent_days >= 90
