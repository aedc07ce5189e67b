-- uses: audit_rows
WITH steps AS (
    SELECT *, happened_at > lag(happened_at) OVER (PARTITION BY actor ORDER BY happened_at) + INTERVAL 30 MINUTES AS anew
    FROM (SELECT DISTINCT * FROM audit_rows WHERE status_code = 200 AND contains(actor, '@'))
)
SELECT
    actor AS email,
    min(happened_at) AS session_start,
    max(happened_at) AS session_end,
    count(*) AS events,
    count(*) FILTER (of_accounts AND signs_in) AS logins
FROM (SELECT *, count(*) FILTER (anew) OVER (PARTITION BY actor ORDER BY happened_at) AS visit FROM steps)
GROUP BY actor, visit
