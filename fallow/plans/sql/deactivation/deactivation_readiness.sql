-- uses: based_candidates, protected, login_events
WITH targets AS (SELECT * FROM based_candidates WHERE email NOT IN (FROM protected)),
active_people AS (
    SELECT actor FROM audit_rows WHERE status_code = 200 AND contains(actor, '@') AND happened_on >= DATE '2024-04-02'
),
checks (check_name, measured, bound) AS (
    SELECT 'history_days', DATE '2024-06-30' - CAST(floor_ts AS DATE), 100 FROM audit_floor
    UNION ALL
    SELECT 'days_without_logins', 100 - count(DISTINCT happened_on), 0
    FROM login_events WHERE happened_on BETWEEN DATE '2024-03-22' AND DATE '2024-06-29'
    UNION ALL
    SELECT 'target_share', count(*) / nullif((SELECT count(*) FROM roster_build), 0), 0.5 FROM targets
    UNION ALL
    SELECT 'floor_share', count(*) FILTER (basis = 'floor') / nullif(count(*), 0), 0.5 FROM targets
    UNION ALL
    SELECT 'unmatchable_targets', count(*), 0 FROM targets WHERE NOT contains(email, '@') OR email <> trim(email, ' ')
    UNION ALL
    SELECT 'recently_active_targets', count(*), 0 FROM targets WHERE email IN (FROM active_people)
)
SELECT *, CASE WHEN check_name = 'history_days' THEN measured >= bound ELSE measured <= bound END AS passed
FROM (SELECT check_name, CAST(coalesce(measured, 0) AS DOUBLE) AS measured, CAST(bound AS DOUBLE) AS bound FROM checks)
