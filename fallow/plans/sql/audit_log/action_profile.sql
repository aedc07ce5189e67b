-- uses: audit_rows
SELECT action_name, count(*) AS events, min(happened_at) AS earliest, max(happened_at) AS latest
FROM audit_rows
WHERE of_accounts
GROUP BY ALL
