-- The successful sign-ins of people, each event once.
-- uses: audit_rows
SELECT DISTINCT *, actor AS email, event_date >= DATE '2024-03-22' AS in_lookback
FROM audit_rows
WHERE of_accounts AND signs_in AND status_code = 200 AND contains(actor, '@')
