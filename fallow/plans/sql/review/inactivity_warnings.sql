-- uses: account_standing, protected
SELECT
    user_id, email, never_logged_in, effective_last_activity,
    CAST(effective_last_activity AS DATE) + 90 AS due_date,
    90 - days_inactive AS days_left
FROM account_standing
WHERE days_inactive BETWEEN 76 AND 89 AND email NOT IN (FROM protected)
