-- uses: inactive_candidates, protected
SELECT email, user_id, days_inactive, 'disable' AS action
FROM inactive_candidates
WHERE email NOT IN (FROM protected)
ORDER BY email, user_id
LIMIT 1
