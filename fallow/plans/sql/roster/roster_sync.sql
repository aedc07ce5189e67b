-- uses: roster_build
SELECT
    user_id,
    CASE WHEN old_email IS NULL THEN 'insert' WHEN email IS NULL THEN 'delete' ELSE 'update' END AS change,
    old_email,
    email AS new_email
FROM (
    SELECT id AS user_id, lower(user_name) AS old_email FROM roster_snapshots
    WHERE active AND user_name IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM roster_snapshots)
)
FULL JOIN roster_build USING (user_id)
WHERE old_email IS DISTINCT FROM email
