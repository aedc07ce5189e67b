-- uses: login_spells
SELECT email, day AS last_login_day, day + 90 AS alert_day, next_day AS returned_day
FROM login_spells
WHERE alert_day <= '2024-06-30' AND coalesce(next_day > alert_day, true)
