-- uses: deactivation_targets, latest_employments
WITH placed AS (
    SELECT
        CASE WHEN contains(email, '@') THEN string_split(email, '@')[-1] ELSE '(none)' END AS domain,
        coalesce(department, '(none)') AS department,
        user_id
    FROM roster_build LEFT JOIN latest_employments USING (email)
)
SELECT
    level, domain, department,
    count(*) AS accounts,
    count(days_inactive) AS flagged,
    count(deactivation_targets.user_id) AS targets,
    flagged / accounts AS flagged_share
FROM (
    SELECT 'department' AS level, * FROM placed
    UNION ALL SELECT 'domain', domain, '', user_id FROM placed
    UNION ALL SELECT 'total', '', '', user_id FROM placed
)
LEFT JOIN inactive_candidates USING (user_id)
LEFT JOIN deactivation_targets USING (user_id)
GROUP BY level, domain, department
