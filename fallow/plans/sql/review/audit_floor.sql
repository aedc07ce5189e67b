-- uses: audit_rows
SELECT min(happened_at) AS floor_ts FROM audit_rows WHERE of_accounts
