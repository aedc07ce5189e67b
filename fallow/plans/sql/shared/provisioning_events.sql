-- The events that add a person at the account level, each once.
-- uses: audit_rows
SELECT DISTINCT *, target AS email
FROM audit_rows
WHERE of_accounts AND adds AND workspace_id = '0' AND contains(target, '@')
