-- uses: inactive_candidates, identity_alias_groups
SELECT
    user_id, own.email, days_inactive,
    other.email AS alias_email,
    happened_at AS alias_login_ts,
    CAST(DATE '2024-06-30' - happened_on AS INTEGER) AS true_days_inactive
FROM inactive_candidates
JOIN identity_alias_groups AS own USING (email)
JOIN identity_alias_groups AS other ON other.group_email = own.group_email AND other.email <> own.email
JOIN login_events ON actor = other.email AND in_lookback AND happened_at >= '2024-04-02'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY happened_at DESC, other.email) = 1
