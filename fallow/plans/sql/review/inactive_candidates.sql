-- uses: account_standing
SELECT * FROM account_standing WHERE days_inactive >= 90
