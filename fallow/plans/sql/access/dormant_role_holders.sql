-- uses: inactive_candidates, nested_accounts, protected
SELECT user_id, role_name, email, days_inactive, group_id, depth, email IN (FROM protected) AS safelisted
FROM inactive_candidates
JOIN nested_accounts USING (user_id)
JOIN (SELECT group_id, unnest(role_names) AS role_name FROM account_groups) USING (group_id)
WHERE role_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, role_name ORDER BY depth, group_id) = 1
