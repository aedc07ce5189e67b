-- uses: based_candidates
SELECT
    basis = 'onboarding' AS has_onboarding_event,
    count(*) AS n,
    min(effective_last_activity) AS earliest,
    max(effective_last_activity) AS latest
FROM based_candidates
WHERE basis <> 'login'
GROUP BY basis
