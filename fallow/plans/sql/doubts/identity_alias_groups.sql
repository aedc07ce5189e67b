-- uses: audit_rows
WITH RECURSIVE renames AS (
    FROM audit_rows
    WHERE of_accounts AND action_name = 'updateUser' AND status_code = 200
        AND contains(target, '@') AND contains(new_name, '@') AND target <> new_name
),
links (one, other) AS (SELECT target, new_name FROM renames UNION SELECT new_name, target FROM renames),
reach (email, relative) AS (
    SELECT one, one FROM links UNION SELECT email, other FROM reach JOIN links ON relative = one
)
SELECT
    email,
    min(relative) AS group_email,
    count(DISTINCT relative) AS group_size,
    last(new_name ORDER BY happened_at NULLS FIRST, event_id) AS latest_email
FROM reach LEFT JOIN renames ON new_name = relative
GROUP BY email
