-- uses: audit_floor
WITH creations AS (FROM audit_rows WHERE of_accounts AND adds AND workspace_id = '0'),
signals AS (
    SELECT
        principal,
        (SELECT max(happened_at) FROM audit_rows WHERE actor = principal AND status_code = 200) AS last_success_ts,
        (SELECT min(happened_at) FROM creations WHERE target = principal) AS onboarded_ts,
        (FROM audit_floor) AS floor_ts
    FROM (SELECT actor AS principal FROM audit_rows UNION SELECT target FROM creations)
    WHERE principal <> '' AND NOT contains(principal, '@')
)
SELECT
    * EXCLUDE floor_ts,
    coalesce(last_success_ts, onboarded_ts, floor_ts) AS effective_last_activity,
    CAST(DATE '2024-06-30' - CAST(effective_last_activity AS DATE) AS INTEGER) AS days_inactive
FROM signals
WHERE days_inactive >= 90
