-- uses: deactivation_targets, nested_accounts
SELECT
    group_id,
    count(roster_build.user_id) AS accounts,
    count(inactive_candidates.user_id) AS flagged,
    count(deactivation_targets.user_id) AS targets,
    accounts > 0 AND accounts = targets AS emptied
FROM account_groups
LEFT JOIN nested_accounts USING (group_id)
LEFT JOIN roster_build USING (user_id)
LEFT JOIN inactive_candidates USING (user_id)
LEFT JOIN deactivation_targets USING (user_id)
GROUP BY group_id
