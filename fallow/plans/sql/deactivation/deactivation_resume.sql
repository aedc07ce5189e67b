-- uses: deactivation_targets, call_states
SELECT
    email,
    user_id,
    coalesce(calls, 0) AS attempts,
    CASE WHEN calls IS NULL THEN 'not_tried' WHEN active THEN 'still_active' ELSE 'unknown' END AS reason
FROM deactivation_targets
LEFT JOIN (
    SELECT user_id, count(*) AS calls, last(active ORDER BY called_at, call_id) AS active
    FROM call_states WHERE NOT requested_active AND called_at >= '2024-06-30' GROUP BY user_id
) USING (user_id)
WHERE active IS DISTINCT FROM false
