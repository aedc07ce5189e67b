-- uses: policy_validation, inactive_candidates, protected
WITH signals AS (
    SELECT
        policy_name, inactivity_days, user_id, email,
        (
            SELECT max(happened_at) FROM audit_rows
            WHERE of_accounts AND actor = email AND contains(actor, '@') AND status_code = 200
                AND list_contains(login_actions, action_name) AND DATE '2024-06-30' - event_date <= lookback_days
        ) AS signed_in_at,
        (
            SELECT min(happened_at) FROM audit_rows
            WHERE of_accounts AND target = email AND contains(target, '@') AND workspace_id = '0'
                AND list_contains(provisioning_actions, action_name)
        ) AS added_at,
        user_id IN (SELECT user_id FROM inactive_candidates) AS by_standard
    FROM inactivity_policies JOIN policy_validation USING (policy_name) LEFT JOIN roster_build ON true
    WHERE valid
)
SELECT
    policy_name,
    count(user_id) FILTER (by_proposal) AS flagged,
    count(user_id) FILTER (by_proposal AND signed_in_at IS NULL) AS never_logged_in,
    count(user_id) FILTER (by_proposal AND signed_in_at IS NULL AND added_at IS NULL) AS on_floor,
    count(user_id) FILTER (by_proposal AND email NOT IN (FROM protected)) AS targets,
    count(user_id) FILTER (by_proposal AND NOT by_standard) AS added,
    count(user_id) FILTER (by_standard AND by_proposal IS NOT true) AS dropped
FROM (
    SELECT
        *,
        DATE '2024-06-30' - CAST(coalesce(signed_in_at, added_at, (FROM audit_floor)) AS DATE) >= inactivity_days
            AS by_proposal
    FROM signals
)
GROUP BY policy_name
