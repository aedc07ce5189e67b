-- uses: deactivation_targets
SELECT id AS user_id, user_name, CASE WHEN changed THEN false ELSE active END AS active, changed
FROM (SELECT *, id IN (SELECT user_id FROM deactivation_targets) AS changed FROM user_export)
