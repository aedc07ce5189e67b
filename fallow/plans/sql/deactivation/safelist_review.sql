-- uses: inactive_candidates
SELECT
    *,
    CASE
        WHEN shielded > 0 THEN 'shielding'
        WHEN roster_accounts > 0 THEN 'not_needed'
        WHEN email IN (SELECT lower(user_name) FROM user_export) THEN 'not_active'
        WHEN trim(email, ' ') IN (SELECT trim(lower(user_name), ' ') FROM user_export) THEN 'padded'
        ELSE 'unknown'
    END AS status
FROM (
    SELECT
        *,
        (SELECT count(*) FROM roster_build WHERE email = entry.email) AS roster_accounts,
        (SELECT count(*) FROM inactive_candidates WHERE email = entry.email) AS shielded
    FROM (SELECT lower(email) AS email, count(*) AS entries FROM safelist WHERE email IS NOT NULL GROUP BY ALL) AS entry
)
