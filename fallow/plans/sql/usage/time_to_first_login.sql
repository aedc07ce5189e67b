-- uses: login_events, onboarding_date
WITH newcomers AS (
    SELECT
        CAST(date_trunc('month', onboarded_ts) AS DATE) AS cohort,
        (
            SELECT min(epoch_us(happened_at) - epoch_us(onboarded_ts)) // 1000000 FROM login_events
            WHERE actor = onboarding_date.email AND happened_at >= onboarded_ts
        ) AS wait
    FROM onboarding_date
)
SELECT
    cohort, onboarded, logged_in,
    waits[(logged_in + 1) // 2] AS median_seconds,
    waits[(9 * logged_in + 9) // 10] AS p90_seconds,
    waits[logged_in] AS max_seconds
FROM (
    SELECT cohort, count(*) AS onboarded, count(wait) AS logged_in, list(wait ORDER BY wait NULLS LAST) AS waits
    FROM newcomers GROUP BY cohort
)
