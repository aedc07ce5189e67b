-- uses: action_profile
SELECT
    policy_name,
    coalesce(
        lookback_days > inactivity_days AND list_count(login_actions) > 0 AND list_count(provisioning_actions) > 0,
        false
    ) AS valid,
    (SELECT count(*) FROM audit_rows WHERE of_accounts AND list_contains(login_actions, action_name)) AS login_rows,
    (SELECT count(*) FROM audit_rows WHERE of_accounts AND list_contains(provisioning_actions, action_name))
        AS provisioning_rows,
    (
        SELECT coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '')
        FROM unnest(list_concat(login_actions, provisioning_actions)) AS listed (name)
        WHERE name NOT IN (SELECT action_name FROM action_profile)
    ) AS unseen_actions
FROM inactivity_policies
