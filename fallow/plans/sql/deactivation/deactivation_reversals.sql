-- uses: call_states
WITH changes AS (
    SELECT
        user_id,
        active,
        CAST(called_at AS DATE) AS run_day,
        CASE WHEN lead(active) OVER later THEN CAST(lead(called_at) OVER later AS DATE) END AS back_on
    FROM call_states
    WHERE active = requested_active
    WINDOW later AS (PARTITION BY user_id ORDER BY called_at, call_id)
)
SELECT
    run_day,
    count(*) AS deactivated,
    count(days_off) AS reversed,
    count(days_off) / count(*) AS reversed_share,
    avg(days_off) AS mean_days_off
FROM (SELECT run_day, min(back_on - run_day) AS days_off FROM changes WHERE NOT active GROUP BY run_day, user_id)
GROUP BY run_day
