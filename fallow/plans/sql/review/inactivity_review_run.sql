-- uses: based_candidates, deactivation_test_one
SELECT
    email, user_id, effective_last_activity, days_inactive, basis,
    CASE
        WHEN email IN (FROM protected) THEN 'safelisted'
        WHEN user_id IN (SELECT user_id FROM deactivation_test_one) THEN 'would_disable'
        ELSE 'held'
    END AS outcome
FROM based_candidates
