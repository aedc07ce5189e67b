-- uses: audit_rows, inactive_candidates
WITH states AS (
    SELECT snapshot_date AS day, id, lower(user_name) AS name, active FROM roster_snapshots WHERE day < '2024-06-30'
    UNION ALL
    SELECT DATE '2024-06-30', id, lower(user_name), active FROM user_export
),
periods AS (
    SELECT day AS seen_on, lag(day) OVER (ORDER BY day) AS seen_before
    FROM (SELECT day FROM states UNION SELECT DATE '2024-06-30')
    QUALIFY seen_before IS NOT NULL
),
changes AS (
    SELECT
        coalesce(old.id, new.id) AS user_id,
        coalesce(old.seen_on, new.seen_on) AS seen_on,
        coalesce(old.seen_before, new.seen_before) AS seen_before,
        old.name AS name_before,
        new.name AS name_after,
        unnest([
            CASE WHEN old.id IS NULL THEN 'added' END,
            CASE WHEN new.id IS NULL THEN 'removed' END,
            CASE WHEN old.active AND NOT new.active THEN 'deactivated' END,
            CASE WHEN new.active AND NOT old.active THEN 'activated' END,
            CASE WHEN old.name <> new.name THEN 'renamed' END
        ]) AS change
    FROM (FROM states JOIN periods ON day = seen_before) AS old
    FULL JOIN (FROM states JOIN periods ON day = seen_on) AS new ON old.id = new.id AND old.seen_on = new.seen_on
),
logged AS (
    SELECT
        event_id,
        happened_at,
        target,
        CASE
            WHEN adds AND workspace_id = '0' THEN 'added'
            WHEN action_name = 'delete' THEN 'removed'
            WHEN action_name = 'deactivateUser' THEN 'deactivated'
            WHEN action_name = 'activateUser' THEN 'activated'
            WHEN action_name = 'updateUser' AND new_name IS NOT NULL THEN 'renamed'
        END AS made
    FROM audit_rows
    WHERE of_accounts AND status_code = 200 AND happened_at < '2024-06-30'
)
SELECT
    user_id,
    seen_on,
    change,
    email,
    event_id,
    happened_at AS event_time,
    user_id IN (SELECT user_id FROM inactive_candidates) AS flagged
FROM (
    SELECT *, CASE WHEN change IN ('removed', 'renamed') THEN name_before ELSE name_after END AS email
    FROM changes WHERE change IS NOT NULL
)
LEFT JOIN logged ON target = email AND made = change AND happened_at >= seen_before + 1 AND happened_at < seen_on + 1
QUALIFY row_number() OVER (PARTITION BY user_id, seen_on, change ORDER BY happened_at, event_id) = 1
