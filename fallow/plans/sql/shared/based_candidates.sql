-- The candidates with the name of the signal they rest on.
-- uses: inactive_candidates
SELECT
    *,
    CASE WHEN NOT never_logged_in THEN 'login' WHEN onboarded_ts IS NOT NULL THEN 'onboarding' ELSE 'floor' END AS basis
FROM inactive_candidates
